"""Test that delivered committee dates propagate to dependent cards. The purchase data is synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tenderline import HistoryStore, Tables, deliver_committee_dates, refresh
from tenderline.cli import main
from tenderline.operators.history import VERSION_COLUMNS
from tenderline.operators.key_sets import KeySet
from tenderline.plans import committees, evidence
from tenderline.plans.narrowing import prune_to_purchase_ids
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.forecast import committee_refresh
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.vocabulary import FORECAST, MILLION
from tests.dictionaries import make_calendar_rows, make_code_rows
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    with_read_counter,
    load_duckdb,
    fetch_arrow,
    write_tables,
)

PRICE = {
    "config_code": 1,
    "money_value": Decimal(600 * MILLION),
    "changed_at": datetime(2021, 5, 20),
}
VERY_LARGE_PURCHASE = {
    "purchase": [{"purchase_id": 1, "type_group": 1, "limit_date": date(2021, 9, 1)}],
    "activity": [{"activity_id": 1, "kind": "purchase", "code": "P-1"}],
    "activity_record": [
        {"record_id": 1, "activity_id": 1, "state_code": 413, "is_last": True}
    ],
    "financial_value": [{"value_id": 1, "activity_id": 1} | PRICE],
    "code_list": make_code_rows(),
    "work_calendar": make_calendar_rows(date(2021, 5, 1), date(2021, 12, 31)),
}
SITTING = {"purchase_id": 1, "card_id": 18, "date_type": FORECAST}
DELIVERY_HISTORY = make_arrow_table(
    "forecast_history",
    [
        SITTING | {"history_id": 1, "estimated_date": date(2021, 7, 13)},
        SITTING | {"history_id": 2, "estimated_date": date(2021, 7, 20)},
        SITTING | {"history_id": 3, "card_id": 22, "estimated_date": date(2021, 12, 1)},
    ],
)


def test_date_delivered_after_compaction_unblocks_downstream_cards(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", VERY_LARGE_PURCHASE)
    old_path, new_path, dates_path = (
        str(tmp_path / name) for name in ("old", "new", "dates.parquet")
    )
    pq.write_table(DELIVERY_HISTORY, dates_path)
    for command in (
        ["refresh", "--store", old_path],
        ["compact", "--store", old_path, "--output", new_path],
        ["committee", "--store", new_path, "--dates", dates_path, "--delivery", "july"],
    ):
        assert main([*command, "--input", folder]) == 0

    old_store, new_store = (HistoryStore(spark, path) for path in (old_path, new_path))
    assert old_store.snapshot().runs().select("card_id", "error").collect() == [
        (19, "missing_anchor")
    ]
    assert new_store.snapshot().runs().select("status").collect() == [("ok",)]
    unblocked_df = (
        new_store.read()
        .where("card_id IN (19, 23) AND date_type = 2")
        .select("card_id", "estimated_date")
    )
    assert dict(unblocked_df.collect()) == {19: date(2021, 8, 9), 23: date(2021, 8, 17)}
    assert new_store.read().groupBy("history_id").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("restarted_as, rows", [("july", 3), ("august", 0)])
def test_delivery_interrupted_before_refresh_completes_on_restart(
    spark, tmp_path, monkeypatch, restarted_as, rows
):
    tables = Tables.from_parquet(
        spark, write_tables(tmp_path / "tables", VERY_LARGE_PURCHASE)
    )
    store = HistoryStore(spark, tmp_path / "store", tables.forecast_history)
    dates_df = spark.createDataFrame(DELIVERY_HISTORY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(committees, "refresh", lambda *_: 1 / 0)
        deliver_committee_dates(tables, DEFAULT_SETTINGS, store, "july", dates_df)
    deliver_committee_dates(
        tables, DEFAULT_SETTINGS, store, restarted_as, dates_df.limit(rows)
    )
    versions_df = (
        store.read().where("card_id IN (18, 19)").select("card_id", "version_no")
    )
    assert sorted(versions_df.collect()) == [(18, 1), (18, 2), (19, 1)]
    assert refresh(tables, DEFAULT_SETTINGS, store, "afterwards").appended.isEmpty()


def test_committee_refresh_matches_three_step_plain_sql(cramped_spark, messy_dir):
    connection = load_duckdb(messy_dir)
    is_delivery = (
        "card_id IN (17, 18) AND purchase_id IS NOT NULL AND date_type IS NOT NULL "
        "AND created_at >= '2021-04-01'"
    )
    refresh_sql = (
        f"SELECT *, 0 AS history_id FROM ({render_plain_sql('forecast_refresh')})"
    )
    connection.sql(f"""
        CREATE TABLE delivered AS FROM ({render_plain_sql("history_append")}) WHERE card_id IN (17, 18);
        DELETE FROM forecast_history WHERE {is_delivery};
        CREATE TABLE old_run AS SELECT purchase_id, error AS old_error FROM ({render_plain_sql("forecast_status")});
        INSERT INTO forecast_history BY NAME {refresh_sql};
        INSERT INTO forecast_history BY NAME FROM delivered;
        CREATE TABLE new_run AS SELECT purchase_id, error AS new_error FROM ({render_plain_sql("forecast_status")});
        INSERT INTO delivered BY NAME {refresh_sql} WHERE purchase_id IN (SELECT purchase_id FROM delivered);
        """)
    expected = fetch_arrow(
        connection,
        f"SELECT {', '.join(VERSION_COLUMNS)}, old_error, new_error FROM delivered "
        "LEFT JOIN old_run USING (purchase_id) LEFT JOIN new_run USING (purchase_id)",
    )
    assert set(expected["card_id"].to_pylist()) > {17, 18}
    assert_tables_equal(committee_refresh(cramped_spark, messy_dir).toArrow(), expected)


def test_committee_refresh_scans_log_once_for_both_refreshes(
    spark, tmp_path, monkeypatch
):
    calls, original_digest = [], evidence.event_digest
    monkeypatch.setattr(
        evidence,
        "event_digest",
        lambda *args: calls.append(args) or original_digest(*args),
    )
    history_fields = {
        "history_id": 1,
        "estimated_date": date(2021, 7, 20),
        "created_at": datetime(2021, 5, 3),
    }
    folder = write_tables(
        tmp_path, VERY_LARGE_PURCHASE | {"forecast_history": [SITTING | history_fields]}
    )
    unblocked_df = (
        committee_refresh(spark, folder)
        .where("card_id = 19")
        .select("old_error", "new_error")
    )
    assert unblocked_df.collect() == [("missing_anchor", None)]
    assert len(calls) == 1


def test_large_dates_source_is_read_once(
    cramped_spark, messy_dir, tmp_path, monkeypatch
):
    tables = Tables.from_parquet(cramped_spark, messy_dir)
    store = HistoryStore(cramped_spark, tmp_path, tables.forecast_history)
    dates_df, rows_read = with_read_counter(tables.forecast_history)
    monkeypatch.setattr(committees, "refresh", lambda *_: 1 / 0)
    for _ in range(2):
        with pytest.raises(ZeroDivisionError):
            deliver_committee_dates(tables, DEFAULT_SETTINGS, store, "july", dates_df)
    assert rows_read.value == tables.forecast_history.count()


def test_materialized_evidence_keeps_duplicate_and_null_ids_and_is_reused_only_for_same_inputs(
    spark, tmp_path
):
    purchases = [{"purchase_id": purchase_id} for purchase_id in (1, 1, 2, None)]
    tables = Tables.from_parquet(
        spark, write_tables(tmp_path, VERY_LARGE_PURCHASE | {"purchase": purchases})
    )
    cached = evidence.materialize_evidence(tables, DEFAULT_SETTINGS)
    assert_tables_equal(
        cached.evidence.select("purchase_id").toArrow(),
        tables.purchase[["purchase_id"]].toArrow(),
    )
    for ids_df, expected in ((spark.range(2), [(1,), (1,)]), (spark.range(0), [])):
        actual_df = evidence.gather(
            prune_to_purchase_ids(cached, KeySet(ids_df)), DEFAULT_SETTINGS
        )
        assert actual_df.select("purchase_id").collect() == expected

    without_history = cached.replace(forecast_history=tables.forecast_history.limit(0))
    without_financial_values = cached.replace(
        financial_value=tables.financial_value.limit(0)
    )
    assert evidence.gather(without_history, DEFAULT_SETTINGS) is cached.evidence
    assert (
        evidence.gather(without_financial_values, DEFAULT_SETTINGS)
        is not cached.evidence
    )
    assert (
        evidence.gather(cached, replace(DEFAULT_SETTINGS, chair_accounts=("other",)))
        is not cached.evidence
    )
