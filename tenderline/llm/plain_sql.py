"""Brute-force DuckDB reference implementations of the queries that can be expressed in plain SQL."""

from importlib.resources import files

SQL_DIR = files(__package__) / "sql"

DEDUPLICATED_LINES = (SQL_DIR / "deduplicated_lines.sql").read_text(encoding="utf-8")
NEAR_DUPLICATES = (SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
INFILLING_DIGESTS = (SQL_DIR / "infilling_digests.sql").read_text(encoding="utf-8")
TOP_COLLOCATIONS = (SQL_DIR / "top_collocations.sql").read_text(encoding="utf-8")
