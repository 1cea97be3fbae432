"""Reference implementations of the queries in plain SQL for DuckDB, using the default settings.

These statements favour clear correctness over performance, and share no code with the Spark
jobs. In a SQL file, `{name}` references the named statement as a CTE, and `({name})` inlines it as
a subquery, which can reference the tables in the enclosing scope. `terms/` contains helper
statements that are only used by other statements.
"""

import re
from importlib.resources import files

SQL_FOLDER = files(__package__) / "sql"
PLACEHOLDER_PATTERN = re.compile(r"\(\{(?P<in_place>\w+)\}\)|\{(?P<shared>\w+)\}")


def has_plain_sql(name: str) -> bool:
    """Return whether query `name` has a SQL implementation. Estimates and predictions do not."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def render_plain_sql(name: str) -> str:
    """Render query `name` as a self-contained statement over views named after the input tables."""
    ctes: dict[str, str] = {}

    def expand_placeholder(match: re.Match) -> str:
        if match["in_place"]:
            return f"({PLACEHOLDER_PATTERN.sub(expand_placeholder, _read_sql_file(match['in_place']))})"
        if match["shared"] not in ctes:
            ctes[match["shared"]] = PLACEHOLDER_PATTERN.sub(
                expand_placeholder, _read_sql_file(match["shared"])
            )
        return match["shared"]

    query = PLACEHOLDER_PATTERN.sub(expand_placeholder, f"SELECT * FROM {{{name}}}")
    cte_definitions = ", ".join(
        f"{cte_name} AS (\n{statement}\n)" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_definitions}\n{query}"


def _read_sql_file(name: str) -> str:
    folder = SQL_FOLDER if has_plain_sql(name) else SQL_FOLDER / "terms"
    return (folder / f"{name}.sql").read_text(encoding="utf-8").strip()
