"""Entry point for `python -m tenderline` and `spark-submit`."""

import sys

from tenderline.cli import main

sys.exit(main())
