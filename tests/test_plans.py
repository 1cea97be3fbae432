"""Tests for physical plan properties that affect performance on large tables."""

import re
from collections import Counter

import pytest

from tenderline import Tables, timeline
from tenderline.operators.skew import ROWS_PER_TASK_SETTING
from tenderline.queries import cards
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.forecast import forecast_status, forecast_timeline


def explained(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def count_table_scans(plan: str) -> Counter:
    """Count the Parquet scans of each table in a physical plan."""
    return Counter(re.findall(r"FileScan parquet .*?/(\w+)\.parquet\]", plan))


def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def shuffling_spark(spark):
    return without_broadcasts(spark)


def test_full_run_scans_large_tables_once_and_avoids_expensive_operators(
    shuffling_spark, messy_dir, capsys
):
    df = forecast_timeline(shuffling_spark, messy_dir)
    df.collect()
    plan = explained(df, capsys)
    for table in (
        "activity_log",
        "forecast_history",
        "request_reviewer",
        "financial_value",
    ):
        assert count_table_scans(plan)[table] == 1
    assert (
        count_table_scans(plan)["activity_record"]
        == count_table_scans(plan)["purchase"]
        == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Window", plan)


def test_result_filter_does_not_duplicate_rule_expressions(
    shuffling_spark, messy_dir, capsys
):
    failed_df = forecast_status(shuffling_spark, messy_dir).where(
        "error IS NOT NULL AND card_id > 20"
    )
    assert explained(failed_df, capsys).count("next_day(") == explained(
        forecast_status(shuffling_spark, messy_dir), capsys
    ).count("next_day(")


def test_single_card_query_reads_only_required_data(shuffling_spark, messy_dir, capsys):
    plan = explained(cards.card_30_contract_signed(shuffling_spark, messy_dir), capsys)
    assert count_table_scans(plan) == {"purchase": 1, "forecast_history": 1}
    assert "In(card_id, [22,27])" in plan
    assert "card_url:string" not in plan


def test_request_scans_are_pruned_per_card(shuffling_spark, messy_dir, capsys):
    specification_plan = explained(
        cards.card_03_specification(shuffling_spark, messy_dir), capsys
    )
    assert "request_reviewer" not in count_table_scans(specification_plan)
    change_request_plan = explained(
        cards.card_20_change_request(shuffling_spark, messy_dir), capsys
    )
    assert "In(thread_code, [5,6,7,8])" in change_request_plan


def test_purchases_and_requests_share_one_log_scan(shuffling_spark, messy_dir, capsys):
    df = cards.card_07_documents(shuffling_spark, messy_dir)
    df.collect()
    assert count_table_scans(explained(df, capsys))["activity_log"] == 1


def test_large_table_run_avoids_broadcasts_and_scans_log_and_edges_once(
    spark, messy_dir, capsys
):
    session = without_broadcasts(spark)
    session.conf.set(ROWS_PER_TASK_SETTING, "40")
    tables = Tables.from_parquet(session, messy_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_dfs = {name: tables[name] for name in ("activity_log", "activity_relation")}
    instrumented_dfs = {
        name: df.mapInArrow(count_rows, df.schema) for name, df in source_dfs.items()
    }
    df = timeline(tables.replace(**instrumented_dfs), DEFAULT_SETTINGS)
    df.collect()
    plan = explained(df, capsys)
    assert "_salt" in plan and "Broadcast" not in plan
    assert rows_read.value == sum(df.count() for df in source_dfs.values())
    assert (
        count_table_scans(plan)["forecast_history"]
        == count_table_scans(plan)["activity_record"]
        == 1
    )


def test_salted_lot_join_preserves_tender_filter_pushdown(spark, messy_dir, capsys):
    session = without_broadcasts(spark)
    session.conf.set(ROWS_PER_TASK_SETTING, "1")
    plan = explained(cards.card_26_bids_close(session, messy_dir), capsys)
    assert "_salt" in plan
    assert (
        len(re.findall(r"PushedFilters: \[[^\n]*In\(placing_method", plan))
        == count_table_scans(plan)["purchase"]
    )
