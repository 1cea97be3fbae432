"""Large tables are processed without redundant shuffles or recomputation."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tenderline import HistoryStore, Tables
from tenderline.operators import key_sets
from tenderline.operators.changes import find_affected_purchase_ids
from tenderline.operators.history import current_rows
from tenderline.operators.skew import ROWS_PER_TASK_SETTING
from tenderline.plans import patching
from tenderline.plans.evidence import gather
from tenderline.plans.extracts import COPIES, Extracts
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.sources import commits, copies
from tenderline.sources.copies import sync_copies
from tenderline.sources.history_store import CURRENT_TABLE
from tenderline.sources.scratch import materialize
from tests.support import assert_tables_equal


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that treats a few kilobytes as a large table and writes them as multiple files."""
    new_session = spark.newSession()
    new_session.conf.set(ROWS_PER_TASK_SETTING, "100")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return new_session


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the last DataFrame written to each table, keyed by table name."""
    last_writes, original_writer = {}, commits._writer

    def spy_writer(df, table, *args):
        last_writes[table.name] = df
        return original_writer(df, table, *args)

    monkeypatch.setattr(commits, "_writer", spy_writer)
    return last_writes


def get_shuffle_types(df, capsys) -> list[str]:
    df.explain()
    return [
        exchange.partition("partitioning")[0]
        for exchange in capsys.readouterr().out.split("Exchange ")[1:]
    ]


def versions(spark, num_purchases: int):
    """Build a forecast history with duplicate and null version numbers, and some null card IDs and date types."""
    history_df = spark.range(6000).selectExpr(
        "id AS history_id",
        f"id % {num_purchases} AS purchase_id",
        "int(nullif(id % 3, 0)) AS card_id",
        "if(id % 7 = 0, NULL, 2) AS date_type",
        "int(nullif(id % 11 DIV 4, 0)) AS version_no",
        "date_from_unix_date(int(id)) AS estimated_date",
        "string(NULL) AS card_url",
        "int(NULL) AS indication",
        "int(NULL) AS deviation_days",
        "CAST(NULL AS timestamp_ntz) AS created_at",
    )
    return materialize(history_df)


@pytest.mark.parametrize("purchases, first_shuffle", [(500, "range"), (2, "hash")])
def test_current_rows_reuse_range_shuffle_unless_purchase_is_hot_key(
    session, tmp_path, written, capsys, purchases, first_shuffle
):
    history_df = versions(session, purchases)
    store = HistoryStore(session, tmp_path)
    store.append("load", lambda _: history_df)
    store.update_current()
    assert get_shuffle_types(written["current"], capsys) == [first_shuffle]
    current_df = store.snapshot().tables.read(CURRENT_TABLE)
    assert_tables_equal(current_df.toArrow(), current_rows(history_df).toArrow())
    file_stats = (
        current_df.groupBy("_metadata.file_name")
        .agg(F.min("purchase_id"), F.max("purchase_id"))
        .collect()
    )
    key_ranges = sorted((min_id, max_id) for _, min_id, max_id in file_stats)
    assert len(key_ranges) > 1 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(key_ranges)
    )


def test_bulk_corrections_compute_evidence_once(spark, messy_dir, monkeypatch):
    tables = Tables.from_parquet(spark, messy_dir)
    gather_calls = []
    evidence_df = materialize(gather(tables, DEFAULT_SETTINGS))
    diffs = {
        "purchase": tables.purchase.where("hash(purchase_id) % 3 = 0"),
        "request_reviewer": tables.request_reviewer.where("hash(review_id) % 20 = 0"),
    }
    expected = evidence_df.join(
        find_affected_purchase_ids(tables, diffs), "purchase_id", "left_semi"
    ).toArrow()
    assert 2 < diffs["purchase"].count() < expected.num_rows < evidence_df.count()

    monkeypatch.setattr(key_sets, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(patching, "MAX_NARROWED_SHARE", 0)
    monkeypatch.setattr(
        patching, "gather", lambda *args: gather_calls.append(args) or gather(*args)
    )
    actual_df = patching.recompute_affected_evidence(
        tables,
        DEFAULT_SETTINGS,
        diffs,
        lambda ids: ids.seek(evidence_df, "purchase_id"),
    )
    assert len(gather_calls) == 1
    assert (
        actual_df.toArrow().sort_by("purchase_id").to_pylist()
        == expected.sort_by("purchase_id").to_pylist()
    )


def test_history_copy_uses_one_shuffle(session, messy_dir, tmp_path, written, capsys):
    tables = Tables.from_parquet(session, messy_dir).replace(
        forecast_history=versions(session, 500)
    )
    (copy,) = (copy for copy in COPIES if copy.source == "forecast_history")
    with commits.CommitLog(session, str(tmp_path)).commit() as txn:
        sync_copies(txn, tables, [copy])
    assert get_shuffle_types(written[copy.table.name], capsys) == ["range"]
    assert_tables_equal(
        copy.read(txn).drop("origin").toArrow(),
        current_rows(tables.forecast_history).toArrow(),
    )


def test_initial_load_of_stored_rows_uses_one_shuffle(
    session, messy_dir, tmp_path, written, capsys
):
    tables = Tables.from_parquet(session, messy_dir).replace(
        forecast_history=versions(session, 500)
    )
    extracts = Extracts(session, str(tmp_path)).catch_up(tables, DEFAULT_SETTINGS)
    assert get_shuffle_types(written["stored"], capsys) == ["range"]
    assert_tables_equal(
        extracts.stored().toArrow(), current_rows(tables.forecast_history).toArrow()
    )


def test_files_are_compared_once_when_change_is_certain(
    spark, messy_dir, tmp_path, monkeypatch
):
    compared_dfs = []
    original_changes = copies._changes
    monkeypatch.setattr(
        copies, "_changes", lambda df: compared_dfs.append(df) or original_changes(df)
    )
    tables = Tables.from_parquet(spark, messy_dir)
    commit_log = commits.CommitLog(spark, str(tmp_path))
    copies_to_sync = [
        copy for copy in COPIES if copy.source in ("financial_value", "lot_export")
    ]
    for source_tables in (
        tables,
        tables.replace(financial_value=tables.financial_value.limit(0)),
    ):
        with commit_log.commit() as txn:
            diffs = sync_copies(txn, source_tables, copies_to_sync)
        assert set(compared_dfs[-1].inputFiles()) == set(
            txn.read(copies.FILES_TABLE).inputFiles()
        )
    assert list(diffs) == ["financial_value"]
    assert_tables_equal(
        diffs["financial_value"]().toArrow(),
        tables.financial_value.distinct().toArrow(),
    )


def test_duplicate_and_null_edges_are_dropped_once(
    session, messy_dir, tmp_path, written, capsys
):
    edges_df = session.sql(
        "VALUES (1L, 2L), (1, 2), (1, NULL), (NULL, 2), (2, 2)"
    ).toDF("parent_id", "child_id")
    tables = Tables.from_parquet(session, messy_dir).replace(activity_relation=edges_df)
    copies_to_sync = [copy for copy in COPIES if copy.source == "activity_relation"]
    with commits.CommitLog(session, str(tmp_path)).commit() as txn:
        sync_copies(txn, tables, copies_to_sync)
    assert (
        get_shuffle_types(written["activity_relation-by-child_id"], capsys) == []
    ), "only the writer may shuffle"
    for copy in copies_to_sync:
        assert sorted(copy.read(txn).drop("origin").collect()) == [(1, 2), (2, 2)]
