"""Test that corrected tables are ingested incrementally, without redundant scans or recomputation."""

import pytest
from pyspark.sql import functions as F

from tenderline import Tables
from tenderline.operators import key_sets
from tenderline.operators.events import filter_approval_events
from tenderline.operators.relational import find_differing_rows
from tenderline.plans import patching
from tenderline.plans.evidence import ALL_DEPENDENCIES, Source, gather
from tenderline.plans.extracts import COPIES
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.sources.commits import CommitLog
from tenderline.sources.copies import sync_copies
from tenderline.sources.scratch import materialize
from tests.support import assert_tables_equal, with_read_counter


def test_both_activity_log_copies_sync_in_one_scan(spark, messy_dir, tmp_path):
    tables = Tables.from_parquet(spark, messy_dir)
    events_copy, authors_copy = (
        copy for copy in COPIES if copy.source == "activity_log"
    )
    for log_df in (tables.activity_log, tables.activity_log.where("log_id % 3 > 0")):
        instrumented_df, rows_read = with_read_counter(log_df)
        with CommitLog(spark, str(tmp_path)).commit() as draft:
            sync_copies(
                draft,
                tables.replace(activity_log=instrumented_df),
                [events_copy, authors_copy],
            )
        assert rows_read.value == log_df.count()
        expected_df = (
            filter_approval_events(log_df)
            .where("activity_id IS NOT NULL")
            .select("account", "activity_id")
            .distinct()
        )
        assert not expected_df.isEmpty()
        assert_tables_equal(
            authors_copy.read(draft).drop("origin").toArrow(), expected_df.toArrow()
        )


@pytest.fixture(scope="module")
def evidence(spark, messy_dir):
    return materialize(gather(Tables.from_parquet(spark, messy_dir), DEFAULT_SETTINGS))


@pytest.fixture
def gathered(monkeypatch) -> list[set]:
    """Record the dependencies requested by each call to `patching.gather`."""
    calls = []

    def spy_on_gather(tables, settings, needs=ALL_DEPENDENCIES):
        calls.append(set(needs))
        return gather(tables, settings, needs)

    monkeypatch.setattr(patching, "gather", spy_on_gather)
    return calls


def apply_differences(tables, previous_df, **differences):
    return patching.recompute_affected_evidence(
        tables,
        DEFAULT_SETTINGS,
        differences,
        lambda ids: ids.seek(previous_df, "purchase_id"),
    )


def test_purchase_edits_are_patched_in_same_pass_as_other_changes(
    spark, messy_dir, evidence, gathered
):
    before = Tables.from_parquet(spark, messy_dir)
    max_lot_entity_id = before.lot_export.agg(F.max("lot_entity_id")).first()[0]
    lot_sql = f"CASE purchase_id % 9 WHEN 0 THEN NULL WHEN 1 THEN {max_lot_entity_id} ELSE lot_entity_id END"
    column_edits = {
        "placing_method": F.expr("nullif(placing_method, 5)"),
        "lot_entity_id": F.expr(lot_sql),
    }
    edited_tables = {
        "purchase": before.purchase.where("purchase_id % 41 > 0").withColumns(
            column_edits
        ),
        "financial_value": before.financial_value.where("value_id % 53 > 0"),
    }
    after = before.replace(**edited_tables)
    differences = {
        name: find_differing_rows(before[name], after[name]) for name in edited_tables
    }
    patches_df = materialize(apply_differences(after, evidence, **differences))
    assert gathered == [{Source.AMOUNTS, Source.LOTS}]

    replaced_ids_df = patches_df.select("purchase_id").union(
        differences["purchase"].select("purchase_id")
    )
    patched_df = patches_df.unionByName(
        evidence.join(replaced_ids_df, "purchase_id", "left_anti")
    )
    assert_tables_equal(
        patched_df.toArrow(), materialize(gather(after, DEFAULT_SETTINGS)).toArrow()
    )
    assert apply_differences(after, evidence, purchase=after.purchase.limit(0)) is None


@pytest.mark.parametrize("known_as", ["missing", "repeated"])
def test_purchases_with_missing_or_duplicate_evidence_are_fully_recomputed(
    spark, messy_dir, evidence, gathered, monkeypatch, known_as
):
    monkeypatch.setattr(key_sets, "MAX_LISTED_KEYS", 2)
    monkeypatch.setattr(patching, "MAX_NARROWED_SHARE", 0)
    tables = Tables.from_parquet(spark, messy_dir)
    is_target = F.expr("purchase_id % 7 = 0")
    previous_dfs = {
        "missing": evidence.where(~is_target),
        "repeated": evidence.union(evidence.where(is_target)),
    }
    differences = {
        "purchase": tables.purchase.where(is_target),
        "request_reviewer": tables.request_reviewer,
    }
    actual_df = materialize(
        apply_differences(tables, previous_dfs[known_as], **differences)
    )
    assert gathered == [ALL_DEPENDENCIES]
    assert_tables_equal(
        actual_df.where(is_target).toArrow(), evidence.where(is_target).toArrow()
    )
