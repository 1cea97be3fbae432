"""Test that every query succeeds when all tables are empty, as in a new deployment."""

from functools import partial

import pytest

from tenderline.queries.catalog import QUERIES
from tests.support import collect_records, run_concurrently, write_tables

FIXED_ROW_COUNTS = {"forecast_strict": 1, "load_inputs": 12, "orphan_references": 10}


@pytest.fixture(scope="module")
def results(selected_cases, spark, tmp_path_factory):
    folder = write_tables(tmp_path_factory.mktemp("empty"), {})

    def run_query(name: str) -> list[dict]:
        return collect_records(QUERIES[name](spark, folder))

    return run_concurrently(
        {case["name"]: partial(run_query, **case) for case in selected_cases}
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
