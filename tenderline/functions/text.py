"""String helpers that follow the source databases' collation, ignoring case and trailing spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.functions.columns import is_in


def normalize_text(column: Column | str) -> Column:
    """Lowercase `column` and trim trailing spaces. Leading spaces are preserved."""
    return F.lower(F.rtrim(column))


def folded(value: str | int) -> str:
    """Normalize a Python value the same way as `normalize_text`."""
    return str(value).rstrip(" ").lower()


def matches_any(column: Column | str, *values: str | int) -> Column:
    """Check whether `column` equals any of `values` after normalizing both sides."""
    return is_in(normalize_text(column), map(folded, values))


def link(code: Column | str, prefix: str, suffix: str = "") -> Column:
    """Build the form URL for `code`; null if `code` is null."""
    return F.concat(F.lit(prefix), code, F.lit(suffix))
