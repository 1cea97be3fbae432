"""Refreshes follow the files of their tables when those are added, corrected or removed."""

import os
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from shutil import copytree

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tenderline import (
    Extracts,
    HistoryStore,
    InputError,
    Tables,
    reconcile,
    refresh,
    timeline,
)
from tenderline.operators.changes import find_affected_purchase_ids
from tenderline.operators.history import VERSION_COLUMNS
from tenderline.operators.relational import find_differing_rows
from tenderline.plans.evidence import gather
from tenderline.plans.upkeep import read_effective_history, write_versions
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.history import current_timeline, last_estimate
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.sources.commits import CommitLog
from tenderline.sources.copies import Copy, sync_copies
from tenderline.sources.scratch import materialize
from tenderline.streaming.job import read_stream
from tenderline.streaming.refresh import ReconcileJob, RefreshJob
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    load_duckdb,
    fetch_arrow,
    run_concurrently,
    write_tables,
)

# For each table, an edit of a few rows that only its own way of reaching purchases can find.
EDITS = {
    "purchase": "SELECT * REPLACE (if(placing_method = 5, 2, placing_method) AS placing_method) "
    "FROM rows WHERE purchase_id % 41 > 0",
    "activity": "SELECT * REPLACE (if(activity_id % 7 = 0, plan_date + 900, plan_date) AS plan_date) "
    "FROM rows WHERE activity_id % 97 > 0 AND year(schedule_end) IS DISTINCT FROM 2020",
    "activity_relation": "FROM rows WHERE child_id % 47 > 0",
    "activity_record": "FROM rows WHERE record_id % 89 > 0",
    "activity_log": "SELECT * REPLACE (logged_at + to_days(if(log_id % 101 = 0, 9, 0)) AS logged_at) "
    "FROM rows",
    "financial_value": "FROM rows WHERE value_id % 53 > 0",
    "request_reviewer": "FROM rows WHERE request_id % 43 > 0",
    "lot_export": "FROM rows WHERE lot_id % 19 > 0",
    "user_account": "FROM rows WHERE lower(trim(account)) != "
    "(SELECT max(lower(trim(account))) FROM rows WHERE list_contains(group_codes, 63) AND NOT is_deleted)",
}


def rewrite_table(
    folder: Path, table: str, statement: str, file: str = "0.parquet"
) -> None:
    path = folder / f"{table}.parquet" / file
    rows = pq.read_table(path)
    pq.write_table(
        fetch_arrow(duckdb.connect().register("rows", rows), statement).cast(
            rows.schema
        ),
        path,
    )


def load_duckdb_with_history(folder: Path, store: HistoryStore):
    connection = load_duckdb(folder).register("stored", store.read().toArrow())
    connection.sql("CREATE OR REPLACE TABLE forecast_history AS FROM stored")
    return connection


def open_tables_and_store(spark, folder: Path) -> tuple[Tables, HistoryStore]:
    tables = Tables.from_parquet(spark, folder)
    return tables, HistoryStore(spark, f"{folder}-store", tables.forecast_history)


def reconcile_and_verify(
    spark, folder: Path, run_id: str, settings=DEFAULT_SETTINGS
) -> tuple[int, int]:
    """Checks that a call appends what a full refresh would, and gives its purchases and rows."""
    tables, store = open_tables_and_store(spark, folder)
    statement = render_plain_sql("forecast_refresh").replace(
        str(DEFAULT_SETTINGS.today), str(settings.today)
    )
    expected = fetch_arrow(load_duckdb_with_history(folder, store), statement)
    result = reconcile(tables, settings, store, run_id)
    assert_tables_equal(result.appended.select(*VERSION_COLUMNS).toArrow(), expected)
    return result.status.count(), expected.num_rows


def corrections_of_every_table_are_found_and_reach_few_purchases(spark, folder):
    everyone, _ = reconcile_and_verify(spark, folder, "first")
    for table in sorted(EDITS.keys() - {"user_account"}):
        rewrite_table(folder, table, EDITS[table])
    rewrite_table(
        folder, "forecast_history", "FROM rows WHERE purchase_id % 37 > 0", "1.parquet"
    )
    purchases, rows = reconcile_and_verify(spark, folder, "corrected")
    assert 0 < purchases < everyone * 0.6 and rows > 0
    rewrite_table(folder, "financial_value", "FROM rows ORDER BY value_id")
    assert reconcile_and_verify(spark, folder, "supplied-again") == (0, 0)


def what_was_taken_in_before_a_stop_or_written_by_others_is_not_forgotten(
    spark, folder
):
    everyone, _ = reconcile_and_verify(spark, folder, "first")
    (folder / "lot_export.parquet" / "2.parquet").unlink()
    tables, store = open_tables_and_store(spark, folder)
    Extracts.of(store).catch_up(tables, DEFAULT_SETTINGS)
    dates = tables.forecast_history.where(
        "card_id = 18 AND date_type = 3 AND purchase_id % 5 = 0"
    )
    write_versions(
        store,
        "dates",
        dates.withColumn("estimated_date", dates.estimated_date + 60),
        False,
    )
    purchases, rows = reconcile_and_verify(spark, folder, "after-stop")
    assert 0 < purchases < everyone and rows > 0


def another_day_calendar_or_dictionary_reaches_every_purchase(spark, folder):
    everyone, _ = reconcile_and_verify(spark, folder, "first")
    monday = replace(DEFAULT_SETTINGS, today=date(2021, 5, 24))
    assert reconcile_and_verify(spark, folder, "monday", monday)[0] == everyone
    rewrite_table(folder, "work_calendar", "FROM rows WHERE month(calendar_date) != 6")
    assert reconcile_and_verify(spark, folder, "days-off", monday)[0] == everyone
    rewrite_table(folder, "code_list", "FROM rows WHERE list_name != 'thread'")
    assert min(reconcile_and_verify(spark, folder, "fewer-threads", monday)) > 0


def a_stream_sees_replaced_files_of_the_log_and_the_history(spark, folder):
    inbox = Path(f"{folder}-inbox")
    notices = pq.read_table(folder / "purchase.parquet")["purchase_id"][:200]
    inbox.mkdir()
    for batch in range(2):
        tables, store = open_tables_and_store(spark, folder)
        expected = fetch_arrow(
            load_duckdb_with_history(folder, store),
            render_plain_sql("forecast_refresh"),
        )
        logged = [{"log_id": 1, "activity_id": own} for own in notices.to_pylist()]
        pq.write_table(
            make_arrow_table("activity_log", logged), inbox / f"{batch}.parquet"
        )
        RefreshJob(tables, store.path, DEFAULT_SETTINGS).catch_up(
            read_stream(spark, inbox, "activity_log")
        )
        appended = (
            store.snapshot().added(since=batch).select(*VERSION_COLUMNS).toArrow()
        )
        is_noticed = pc.field("purchase_id").isin(notices.to_pylist())
        assert expected.filter(is_noticed).num_rows > 0
        assert_tables_equal(appended.filter(is_noticed), expected.filter(is_noticed))
        rewrite_table(
            folder,
            "activity_log",
            "SELECT * REPLACE (logged_at - to_days(7) AS logged_at) FROM rows",
        )
        rewrite_table(folder, "forecast_history", "FROM rows WHERE false")


def a_reconciling_stream_carries_corrections_to_purchases_that_no_notice_names(
    spark, folder
):
    inbox = Path(f"{folder}-inbox")
    inbox.mkdir()
    for batch in range(2):
        tables, store = open_tables_and_store(spark, folder)
        expected = fetch_arrow(
            load_duckdb_with_history(folder, store),
            render_plain_sql("forecast_refresh"),
        )
        pq.write_table(
            make_arrow_table("activity_log", [{"log_id": 1}]),
            inbox / f"{batch}.parquet",
        )
        ReconcileJob(tables, store.path, DEFAULT_SETTINGS).catch_up(
            read_stream(spark, inbox, "activity_log")
        )
        assert expected.num_rows > 0
        assert_tables_equal(
            store.snapshot().added(since=batch).select(*VERSION_COLUMNS).toArrow(),
            expected,
        )
        rewrite_table(folder, "financial_value", EDITS["financial_value"])


def a_confirmed_sitting_reaches_only_its_purchase(spark, folder):
    tables, store = open_tables_and_store(spark, folder)
    monday = replace(DEFAULT_SETTINGS, today=date(2021, 5, 24))
    sittings = timeline(tables, monday).where(
        "card_id = 14 AND estimated_date = '2021-05-24'"
    )
    confirmed = materialize(
        sittings.selectExpr("purchase_id", "card_id", "2 AS state_id").limit(1)
    )
    reconcile(tables.replace(card_state=confirmed.limit(0)), monday, store, "morning")
    result = reconcile(tables.replace(card_state=confirmed), monday, store, "evening")
    assert result.status.count() == 1
    facts = result.appended.where("date_type = 3").select("purchase_id", "card_id")
    assert facts.collect() == confirmed.drop("state_id").collect()


def a_repeated_full_refresh_reads_neither_the_tables_nor_old_versions(spark, folder):
    def refreshed(days: int):
        tables, store = open_tables_and_store(spark, folder)
        settings = replace(
            DEFAULT_SETTINGS, today=DEFAULT_SETTINGS.today + timedelta(days)
        )
        return refresh(
            tables, settings, store, f"day-{days}", extracts=Extracts.of(store)
        ).appended

    refreshed(0)
    tables, store = open_tables_and_store(spark, folder)
    store.update_current()
    connection = load_duckdb_with_history(folder, store)
    files = read_effective_history(tables, store).inputFiles()
    assert {Path(file).parents[1].name for file in files} == {"current", "stored"}
    for query in (current_timeline, last_estimate):
        assert_tables_equal(
            query(spark, folder, store.path).toArrow(),
            fetch_arrow(connection, render_plain_sql(query.__name__)),
        )

    # The files are corrupted on purpose, so that reading them again would fail.
    for file in (
        file for table in EDITS for file in (folder / f"{table}.parquet").iterdir()
    ):
        was = file.stat()
        file.write_bytes(bytes(was.st_size))
        os.utime(file, ns=(was.st_atime_ns, was.st_mtime_ns))
    expected = fetch_arrow(
        connection,
        render_plain_sql("forecast_refresh").replace("2021-05-21", "2021-05-24"),
    )
    assert_tables_equal(refreshed(3).select(*VERSION_COLUMNS).toArrow(), expected)
    rewrite_table(folder, "forecast_history", "FROM rows WHERE false")
    assert not any(
        "/stored/" in file
        for file in read_effective_history(
            *open_tables_and_store(spark, folder)
        ).inputFiles()
    )


SCENARIOS = [
    (corrections_of_every_table_are_found_and_reach_few_purchases, "large"),
    (a_stream_sees_replaced_files_of_the_log_and_the_history, "large"),
    (a_repeated_full_refresh_reads_neither_the_tables_nor_old_versions, "large"),
    (a_confirmed_sitting_reaches_only_its_purchase, "large"),
    (another_day_calendar_or_dictionary_reaches_every_purchase, "small"),
    (what_was_taken_in_before_a_stop_or_written_by_others_is_not_forgotten, "small"),
    (a_stream_sees_replaced_files_of_the_log_and_the_history, "small"),
    (
        a_reconciling_stream_carries_corrections_to_purchases_that_no_notice_names,
        "small",
    ),
]


@pytest.fixture(scope="module")
def played(selected_cases, spark, cramped_spark, messy_dir, tmp_path_factory):
    def prepared(scenario, size: str):
        folder = copytree(
            messy_dir, tmp_path_factory.mktemp("corrected") / "the tables"
        )
        return partial(scenario, {"small": spark, "large": cramped_spark}[size], folder)

    cases = [
        (case["scenario"], case["size"])
        for case in selected_cases
        if "scenario" in case
    ]
    return run_concurrently({case: prepared(*case) for case in cases})


@pytest.mark.parametrize("scenario, size", SCENARIOS)
def test_correction_scenario(played, scenario, size):
    played[scenario, size].result()


@pytest.fixture(scope="module")
def reaches(selected_cases, spark, messy_dir):
    """For each edited table, the purchases whose evidence does change, and those that are thought to."""
    before = Tables.from_parquet(spark, messy_dir)
    evidence = materialize(gather(before, DEFAULT_SETTINGS))

    def compared(table: str) -> list[set[int]]:
        rows = pq.read_table(f"{messy_dir}/{table}.parquet")
        edited = fetch_arrow(
            duckdb.connect().register("rows", rows), EDITS[table]
        ).cast(rows.schema)
        after = before.replace(**{table: materialize(spark.createDataFrame(edited))})
        reached = find_affected_purchase_ids(
            after, {table: find_differing_rows(before[table], after[table])}
        )
        found = find_differing_rows(
            evidence, gather(after, DEFAULT_SETTINGS)
        ), reached.join(evidence, "purchase_id")
        return [
            {own for (own,) in rows.select("purchase_id").collect()} for rows in found
        ]

    tables = [case["table"] for case in selected_cases if "table" in case]
    return run_concurrently({table: partial(compared, table) for table in tables})


@pytest.mark.parametrize("table", EDITS)
def test_a_difference_reaches_every_purchase_whose_evidence_it_changes(reaches, table):
    changed, reached = reaches[table].result()
    assert changed and changed <= reached and len(reached) < 450


FINANCIAL_VALUE_COPY = Copy("financial_value", "activity_id")


def sync_and_collect_ids(
    log: CommitLog, tables: Tables, copy: Copy = FINANCIAL_VALUE_COPY
) -> tuple[list[int], list[int] | None]:
    """The ids in the copy after it has caught up, and those of the rows that differed."""
    with log.commit() as draft:
        difference = sync_copies(draft, tables, [copy]).get("financial_value")
    found = copy.read(log.latest()), difference and difference()
    return tuple(
        rows and sorted(row.value_id for row in rows.collect()) for rows in found
    )


def test_a_copy_retracts_a_file_alone_and_counts_a_returning_one_once(spark, tmp_path):
    values = [{"value_id": own} for own in range(4)]
    folder = write_tables(tmp_path / "in", {"financial_value": values}, files=4)
    log = CommitLog(spark, tmp_path / "copies")
    tables = Tables.from_parquet(spark, folder)
    assert sync_and_collect_ids(log, tables) == ([0, 1, 2, 3], [0, 1, 2, 3])
    assert sync_and_collect_ids(log, tables) == ([0, 1, 2, 3], None)
    (first_part,) = log.latest().parts(FINANCIAL_VALUE_COPY.table)
    file = Path(folder, "financial_value.parquet", "0.parquet")

    away = file.rename(tmp_path / "away.parquet")
    assert sync_and_collect_ids(log, tables) == ([1, 2, 3], [0])
    away.rename(file)
    assert sync_and_collect_ids(log, tables) == ([0, 1, 2, 3], [0])
    assert first_part in log.latest().parts(FINANCIAL_VALUE_COPY.table)

    rewrite_table(Path(folder), "financial_value", "FROM rows WHERE false", "1.parquet")
    rewrite_table(
        Path(folder), "financial_value", "FROM rows UNION ALL FROM rows", "2.parquet"
    )
    assert sync_and_collect_ids(log, tables) == ([0, 2, 2, 3], [1, 2])
    assert first_part not in log.latest().parts(FINANCIAL_VALUE_COPY.table)

    filtered = tables.replace(
        financial_value=tables.financial_value.where("value_id < 3")
    )
    assert sync_and_collect_ids(log, filtered) == ([0, 2, 2], [3])
    assert sync_and_collect_ids(log, tables) == ([0, 2, 2, 3], [3])


def test_a_file_that_changes_while_it_is_read_is_refused(spark, tmp_path, monkeypatch):
    folder = Path(write_tables(tmp_path / "in", {"financial_value": [{"value_id": 1}]}))
    log = CommitLog(spark, tmp_path / "copies")
    tables = Tables.from_parquet(spark, folder)

    def reopened_after_a_change() -> Tables:
        rewrite_table(
            folder,
            "financial_value",
            "SELECT * REPLACE (2::BIGINT AS value_id) FROM rows",
        )
        return Tables.from_parquet(spark, folder)

    with monkeypatch.context() as patch, pytest.raises(
        InputError, match="changed while it was read"
    ):
        patch.setattr(tables, "reopened", reopened_after_a_change)
        sync_and_collect_ids(log, tables)
    assert sync_and_collect_ids(log, tables) == ([2], [2])
