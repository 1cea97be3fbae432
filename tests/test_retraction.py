"""After a retraction, a forecast run gives the same results as a run with no prior history."""

import pyarrow.compute as pc
import pytest

from tenderline import HistoryStore, Tables, retract, timeline
from tenderline.plans import retraction
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.plain_sql import render_plain_sql
from tests.support import assert_tables_equal, load_duckdb, fetch_arrow


@pytest.fixture(scope="module")
def repaired(spark, messy_dir, tmp_path_factory):
    """Fail a retraction between its withdrawal and refresh steps, retry it and return (tables, store, result)."""
    tables = Tables.from_parquet(spark, messy_dir)
    store = HistoryStore(
        spark, tmp_path_factory.mktemp("store"), tables.forecast_history
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retraction, "refreshed", lambda *_: 1 / 0)
        retract(tables, DEFAULT_SETTINGS, store, "repair")
    assert store.snapshot().added().isEmpty()
    return tables, store, retract(tables, DEFAULT_SETTINGS, store, "repair")


def test_retry_withdraws_and_refreshes_exactly_once(repaired, messy_dir):
    tables, store, result = repaired
    expected = fetch_arrow(
        load_duckdb(messy_dir), render_plain_sql("history_retraction")
    )
    assert set(expected["reason"].to_pylist()) == {
        "not_applicable",
        "evidence_gone",
        "refreshed",
    }
    assert_tables_equal(
        retract(tables, DEFAULT_SETTINGS, store, "repair").explained.toArrow(), expected
    )
    expected_added = expected.drop_columns(["reason", "old_date"])
    assert_tables_equal(
        store.snapshot().added().select(expected_added.column_names).toArrow(),
        expected_added,
    )
    assert tables.forecast_history.exceptAll(store.read()).isEmpty()
    assert {status for (status,) in result.status.select("status").collect()} == {
        "ok",
        "failed",
    }


def test_dates_after_retraction_match_clean_run(repaired, messy_dir):
    tables, store, _ = repaired
    connection = load_duckdb(messy_dir)
    connection.sql("DELETE FROM forecast_history WHERE card_id NOT IN (17, 18)")
    actual = timeline(
        tables.replace(forecast_history=store.read()), DEFAULT_SETTINGS
    ).toArrow()
    expected = fetch_arrow(connection, render_plain_sql("forecast_timeline"))
    has_date_type = pc.field("date_type").is_valid()
    assert_tables_equal(
        *(
            table.filter(has_date_type).drop_columns("seq")
            for table in (actual, expected)
        )
    )


def test_second_retraction_appends_nothing(repaired):
    tables, store, _ = repaired
    assert retract(tables, DEFAULT_SETTINGS, store, "again").appended.isEmpty()
