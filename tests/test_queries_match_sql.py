"""Tests that each query with a plain SQL equivalent returns the same rows as that SQL."""

from functools import partial

import pytest

from tenderline.queries.catalog import QUERIES
from tenderline.queries.plain_sql import has_plain_sql, render_plain_sql
from tests.support import (
    assert_tables_equal,
    load_duckdb,
    fetch_arrow,
    run_concurrently,
)


@pytest.fixture(scope="module")
def results(selected_cases, spark, cramped_spark, data_dir, messy_dir):
    """Run each selected case in Spark and DuckDB. The messy dataset exercises the large-table code paths."""
    inputs = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "messy": (cramped_spark, messy_dir),
    }

    def run_case(tables: str, name: str):
        session, input_dir = inputs[tables]
        return QUERIES[name](session, input_dir).toArrow(), fetch_arrow(
            load_duckdb(input_dir), render_plain_sql(name)
        )

    return run_concurrently(
        {
            (case["tables"], case["name"]): partial(run_case, **case)
            for case in selected_cases
        }
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if has_plain_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_query_matches_plain_sql(results, tables, name):
    actual, expected = results[tables, name].result()
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
