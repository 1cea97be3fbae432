"""Tests for runs that write to the history. Each scenario has its own store, so they can run concurrently."""

import os
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from pathlib import Path
from shutil import copytree

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tenderline import (
    Extracts,
    ForecastError,
    HistoryStore,
    Tables,
    refresh,
    refresh_codes,
    refresh_days,
)
from tenderline.operators.history import VERSION_COLUMNS, VERSION_ORDER, current_rows
from tenderline.operators.key_sets import KeySet
from tenderline.plans.narrowing import prune_to_purchase_ids
from tenderline.plans.refresh import DEFAULT_ERROR_MESSAGE
from tenderline.plans.upkeep import compact_history, insert_markers, write_versions
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.forecast import calendar_change_impact, forecast_daily_reruns
from tenderline.queries.plain_sql import render_plain_sql
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    load_duckdb,
    fetch_arrow,
    collect_records,
    run_concurrently,
)

RUN_DAYS = [date(2021, 5, 21), date(2021, 5, 24), date(2021, 5, 25)]


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a commit."""


def versions(df):
    return df.selectExpr(*VERSION_COLUMNS).toArrow()


def expected_rows_by_day(folder: str, days: list[date]):
    """Return the rows the plain SQL appends on each of `days`, feeding each day's output back into the history."""
    connection = load_duckdb(folder)
    connection.sql("ALTER TABLE forecast_history ADD COLUMN run_date DATE")
    for day in days:
        statement = render_plain_sql("forecast_refresh").replace(
            str(DEFAULT_SETTINGS.today), str(day)
        )
        connection.sql(
            "INSERT INTO forecast_history BY NAME "
            f"SELECT *, 0 AS history_id, DATE '{day}' AS run_date FROM ({statement})"
        )
    columns = ", ".join(VERSION_COLUMNS)
    return fetch_arrow(
        connection,
        f"SELECT run_date, {columns} FROM forecast_history WHERE run_date IS NOT NULL",
    )


def a_second_run_appends_nothing(tables, store, folder):
    first_run = refresh(tables, DEFAULT_SETTINGS, store, "first")
    second_run = refresh(tables, DEFAULT_SETTINGS, store, "second")
    assert (
        first_run.appended.count()
        == first_run.status.groupBy().sum("rows_appended").first()[0]
        > 0
    )
    assert second_run.appended.isEmpty()
    assert second_run.status.count() == tables.purchase.count()

    history_df = store.read()
    assert history_df.count() == history_df.select("history_id").distinct().count()
    assert tables.forecast_history.exceptAll(history_df).isEmpty()


def a_stopped_run_is_finished_exactly_once(tables, store, folder):
    @contextmanager
    def failing_commit(*args, commit=store._log.commit, **kwargs):
        with commit(*args, **kwargs) as pending_commit:
            yield pending_commit
            if args:
                raise SimulatedCrash

    store._log.commit = failing_commit
    with pytest.raises(SimulatedCrash):
        refresh_days(tables, DEFAULT_SETTINGS, store, RUN_DAYS[:2])
    assert store.read().count() == tables.forecast_history.count()

    reopened_store = HistoryStore(tables.spark, store.path, tables.forecast_history)
    for _ in range(2):
        appended_df = refresh_days(
            tables, DEFAULT_SETTINGS, reopened_store, RUN_DAYS[:2]
        )
    assert_tables_equal(
        appended_df.select("run_date", *VERSION_COLUMNS).toArrow(),
        expected_rows_by_day(folder, RUN_DAYS[:2]),
    )
    assert reopened_store.snapshot().added().count() == appended_df.count()
    assert (
        reopened_store.read().groupBy("history_id").count().where("count > 1").isEmpty()
    )


def each_day_builds_on_the_one_before(tables, store, folder):
    assert_tables_equal(
        forecast_daily_reruns(tables.spark, folder).toArrow(),
        expected_rows_by_day(folder, RUN_DAYS),
    )


def one_code_refreshes_only_its_purchase(tables, store, folder):
    connection = load_duckdb(folder)
    purchase_id, code = connection.sql(
        f"SELECT min(purchase_id), min(code) FROM ({render_plain_sql('forecast_status')}) "
        "GROUP BY lower(rtrim(code)) HAVING count(*) = 1 AND min(status) = 'ok' ORDER BY 1"
    ).fetchall()[0]
    full_refresh = fetch_arrow(connection, render_plain_sql("forecast_refresh"))

    result = refresh_codes(
        tables, DEFAULT_SETTINGS, store, "one", code.swapcase() + "  "
    ).raise_on_error()
    assert [
        (row["purchase_id"], row["return_code"])
        for row in collect_records(result.status)
    ] == [(purchase_id, 0)]
    assert_tables_equal(
        versions(store.snapshot().added()),
        full_refresh.filter(pc.field("purchase_id") == purchase_id),
    )


def some_purchases_get_the_rows_of_a_full_run(tables, store, folder):
    full_refresh = fetch_arrow(
        load_duckdb(folder), render_plain_sql("forecast_refresh")
    )
    selected_df = tables.purchase.where("owner_code = 12").select("purchase_id")
    assert (
        prune_to_purchase_ids(tables, KeySet(selected_df)).activity.count()
        < tables.activity.count() * 0.6
    )

    expected = full_refresh.filter(
        pc.field("purchase_id").isin(selected_df.toArrow()["purchase_id"].to_pylist())
    )
    assert_tables_equal(
        versions(
            refresh(tables, DEFAULT_SETTINGS, store, "some", selected_df).appended
        ),
        expected,
    )


def extracts_read_each_file_once_and_give_the_rows_of_a_full_run(tables, store, folder):
    folder = copytree(folder, Path(f"{store.path}-tables"))
    spark = tables.spark
    extracts = Extracts(tables.spark, f"{store.path}/extracts")
    log_template = {
        "activity_type": 27,
        "element_code": 1022,
        "field_name": "StateId",
        "old_value": "413",
    }
    log_dir = folder / "activity_log.parquet"

    def run_refresh(run_id: str, owner_filter: str):
        current_tables = Tables.from_parquet(spark, folder)
        reopened_store = HistoryStore(
            spark, store.path, current_tables.forecast_history
        )
        selected_df = current_tables.purchase.where(owner_filter)
        return versions(
            refresh(
                current_tables,
                DEFAULT_SETTINGS,
                reopened_store,
                run_id,
                selected_df,
                extracts,
            ).appended
        )

    run_refresh("first", "owner_code = 37")
    processed_files = list(log_dir.iterdir())
    ids = tables.purchase.where("owner_code = 12").toArrow()["purchase_id"].to_pylist()
    log_template["logged_at"] = datetime(2021, 9, 1)
    new_log_rows = [
        log_template | {"log_id": -purchase_id, "activity_id": purchase_id}
        for purchase_id in ids
    ]
    pq.write_table(
        make_arrow_table("activity_log", new_log_rows), log_dir / "arrived.parquet"
    )
    full_refresh = fetch_arrow(
        load_duckdb(folder), render_plain_sql("forecast_refresh")
    )
    # Corrupt the already processed files so that any attempt to reread them fails.
    for file in processed_files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_tables_equal(
        run_refresh("second", "owner_code = 12"),
        full_refresh.filter(pc.field("purchase_id").isin(ids)),
    )
    assert run_refresh("third", "owner_code = 12").num_rows == 0


def unknown_codes_are_answered_and_raise_only_on_request(tables, store, folder):
    result = refresh_codes(
        tables, DEFAULT_SETTINGS, store, "unknown", ["Nowhere", "NOWHERE ", None]
    )
    (status_row,) = collect_records(result.status)
    assert (status_row["code"], status_row["status"], status_row["return_code"]) == (
        "nowhere",
        "not_found",
        -1,
    )
    assert result.appended.isEmpty()
    with pytest.raises(ForecastError, match="unknown code"):
        result.raise_on_error()


def days_off_move_milestones_as_two_runs_would(tables, store, folder):
    connection = load_duckdb(folder)
    milestones_sql = f"SELECT * FROM ({render_plain_sql('forecast_timeline')}) WHERE date_type IN (2, 3)"
    connection.sql(f"CREATE TABLE old_run AS {milestones_sql}")
    connection.sql(
        "UPDATE work_calendar SET working_date = NULL "
        "WHERE calendar_date BETWEEN '2021-05-31' AND '2021-06-04'"
    )
    expected = fetch_arrow(
        connection,
        "SELECT purchase_id, card_id, a.estimated_date AS old_date, b.estimated_date AS new_date, "
        f"(new_date - old_date)::INT AS shift_days FROM old_run a FULL JOIN ({milestones_sql}) b "
        "USING (purchase_id, card_id) WHERE old_date IS DISTINCT FROM new_date",
    )
    assert_tables_equal(
        calendar_change_impact(tables.spark, folder).toArrow(), expected
    )


def markers_are_inserted_once(tables, store, folder):
    inserted_df = insert_markers(tables, DEFAULT_SETTINGS, store, "first")
    assert inserted_df.count() > 0
    assert inserted_df.dropna(
        how="all", subset=["date_type", "estimated_date", "card_url"]
    ).isEmpty()
    assert insert_markers(tables, DEFAULT_SETTINGS, store, "second").isEmpty()


def supplied_dates_become_versions_unless_unchanged(tables, store, folder):
    def make_updates(first_id: int, *days: int):
        series_key = {"purchase_id": 1, "card_id": 18, "date_type": 2}
        rows = [
            series_key
            | {"history_id": first_id + offset, "estimated_date": date(2021, 6, day)}
            for offset, day in enumerate(days)
        ]
        return tables.spark.createDataFrame(make_arrow_table("forecast_history", rows))

    for batch_id, updates_df in [("monday", make_updates(1, 1, 1, 2, 1))] * 2 + [
        ("tuesday", make_updates(10, 1, 3))
    ]:
        write_versions(store, batch_id, updates_df)
    added_rows = collect_records(store.snapshot().added())
    actual = sorted(
        (row["version_no"], row["estimated_date"].day) for row in added_rows
    )
    assert actual == [(1, 1), (2, 2), (3, 1), (4, 3)]


def compaction_accounts_for_every_row_and_is_final(tables, store, folder):
    history_df = tables.forecast_history
    compacted_df = compact_history(history_df, store.path)
    excluded_df = store.snapshot().set_aside()
    assert (
        compacted_df.groupBy().sum("merged_rows").first()[0] + excluded_df.count()
        == history_df.count()
    )
    recompacted_df = compact_history(
        HistoryStore(tables.spark, store.path).read(), f"{store.path}-again"
    )
    assert_tables_equal(versions(recompacted_df), versions(compacted_df))


def a_compacted_store_stands_in_for_its_base(tables, store, folder):
    compact_history(store.read(), f"{store.path}-new")
    compacted_df = HistoryStore(
        tables.spark, f"{store.path}-new", tables.forecast_history
    ).read()
    assert compacted_df.count() == compacted_df.select("history_id").distinct().count()
    assert_tables_equal(
        *(
            current_rows(df).drop(*VERSION_ORDER).toArrow()
            for df in (compacted_df, store.read())
        )
    )


def a_compacted_store_sees_what_its_base_gains_later(tables, store, folder):
    base_df = tables.forecast_history
    compacted_count = compact_history(base_df, store.path).count()
    late_row = {
        "history_id": base_df.groupBy().max("history_id").first()[0] + 1,
        "purchase_id": 1,
        "card_id": 18,
    }
    updated_base_df = base_df.union(
        tables.spark.createDataFrame(make_arrow_table("forecast_history", [late_row]))
    )
    assert (
        HistoryStore(tables.spark, store.path, updated_base_df).read().count()
        == compacted_count + 1
    )


SCENARIOS = [
    extracts_read_each_file_once_and_give_the_rows_of_a_full_run,
    each_day_builds_on_the_one_before,
    a_second_run_appends_nothing,
    a_stopped_run_is_finished_exactly_once,
    some_purchases_get_the_rows_of_a_full_run,
    one_code_refreshes_only_its_purchase,
    unknown_codes_are_answered_and_raise_only_on_request,
    days_off_move_milestones_as_two_runs_would,
    markers_are_inserted_once,
    supplied_dates_become_versions_unless_unchanged,
    compaction_accounts_for_every_row_and_is_final,
    a_compacted_store_stands_in_for_its_base,
    a_compacted_store_sees_what_its_base_gains_later,
]
LARGE_TABLE_SCENARIOS = [
    extracts_read_each_file_once_and_give_the_rows_of_a_full_run,
    some_purchases_get_the_rows_of_a_full_run,
    one_code_refreshes_only_its_purchase,
    unknown_codes_are_answered_and_raise_only_on_request,
]


@pytest.fixture(scope="module")
def played(selected_cases, spark, cramped_spark, messy_dir, tmp_path_factory):
    def prepare_scenario(scenario):
        session = cramped_spark if scenario in LARGE_TABLE_SCENARIOS else spark
        tables = Tables.from_parquet(session, messy_dir)
        store = HistoryStore(
            session,
            tmp_path_factory.mktemp("store") / "history",
            tables.forecast_history,
        )
        return partial(scenario, tables, store, messy_dir)

    return run_concurrently(
        {case["scenario"]: prepare_scenario(**case) for case in selected_cases}
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_history_scenario(played, scenario):
    played[scenario].result()


def test_forecast_error_falls_back_to_default_message():
    assert DEFAULT_ERROR_MESSAGE in str(ForecastError(1, 7, 22, "missing_anchor"))
