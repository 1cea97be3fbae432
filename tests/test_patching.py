"""Tests that incrementally patched evidence matches a full recomputation."""

from datetime import timedelta
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from tenderline import Extracts, Tables
from tenderline.operators.changes import ids_changed_since, find_affected_purchase_ids
from tenderline.operators.relational import find_differing_rows
from tenderline.plans.evidence import gather
from tenderline.plans.patching import recompute_affected_evidence
from tenderline.queries.defaults import RECENT_WINDOW, DEFAULT_SETTINGS
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.sources.scratch import materialize
from tests.support import (
    assert_tables_equal,
    load_duckdb,
    fetch_arrow,
    run_concurrently,
)
from tests.test_corrections import EDITS

DELAY_LOGS_SQL = "SELECT * REPLACE (logged_at + to_days(if(log_id % 23 = 0 AND {}, 9, 0)) AS logged_at) FROM rows"
REQUEST_SOURCE_TABLES = {
    "activity",
    "activity_relation",
    "activity_record",
    "activity_log",
    "request_reviewer",
}
EVENT_SOURCE_TABLES = {"activity_log", "user_account"}


def select_edits(*names: str) -> dict[str, str]:
    return {name: EDITS[name] for name in names}


# Case name -> (edits to apply, tables that patching is expected to query).
CASES = {
    "moves": (
        {"activity_log": DELAY_LOGS_SQL.format("trim(new_value) != '999'")},
        EVENT_SOURCE_TABLES,
    ),
    "agreements": (
        {"activity_log": DELAY_LOGS_SQL.format("new_value = '999'")},
        EVENT_SOURCE_TABLES | REQUEST_SOURCE_TABLES,
    ),
    "rights": (select_edits("user_account"), EVENT_SOURCE_TABLES),
    "states": (select_edits("activity_record"), REQUEST_SOURCE_TABLES),
    "reviews": (select_edits("request_reviewer"), REQUEST_SOURCE_TABLES),
    "money": (select_edits("financial_value"), {"financial_value"}),
    "lots": (select_edits("lot_export"), {"lot_export", "purchase"}),
    "all": (EDITS, set(EDITS)),
}


@pytest.fixture(scope="module")
def patched(selected_cases, spark, cramped_spark, messy_dir, tmp_path_factory):
    """Compute each case's baseline, patched and expected evidence, affected IDs and queried tables."""
    before = Tables.from_parquet(cramped_spark, messy_dir)
    tmp_dir = tmp_path_factory.mktemp("patched")
    gather(Tables.from_parquet(spark, messy_dir), DEFAULT_SETTINGS).write.parquet(
        f"{tmp_dir}/earlier"
    )
    baseline_df = cramped_spark.read.parquet(f"{tmp_dir}/earlier")

    def load_edited_tables(session, case: str) -> Tables:
        edited_dfs = {
            name: session.read.parquet(f"{tmp_dir}/{case}-{name}")
            for name in CASES[case][0]
        }
        return Tables.from_parquet(session, messy_dir).replace(**edited_dfs)

    def run_case(case: str):
        edits, _ = CASES[case]
        for name, statement in edits.items():
            rows = pq.read_table(f"{messy_dir}/{name}.parquet")
            edited_rows = fetch_arrow(
                duckdb.connect().register("rows", rows), statement
            )
            pq.write_table(edited_rows.cast(rows.schema), f"{tmp_dir}/{case}-{name}")
        after = load_edited_tables(cramped_spark, case)
        queried_tables = set()

        def find_spy(name, column, keys):
            queried_tables.add(name)
            return Tables.find(after, name, column, keys)

        after.find = find_spy
        diffs = {
            name: materialize(find_differing_rows(before[name], after[name]))
            for name in edits
        }
        patches_df = recompute_affected_evidence(
            after,
            DEFAULT_SETTINGS,
            diffs,
            lambda ids: ids.seek(baseline_df, "purchase_id"),
        )
        affected_ids = {
            key
            for (key,) in find_affected_purchase_ids(
                load_edited_tables(cramped_spark, case), diffs
            ).collect()
        }
        expected_df = gather(load_edited_tables(spark, case), DEFAULT_SETTINGS)
        return (
            baseline_df.toArrow(),
            patches_df.toArrow(),
            expected_df.toArrow(),
            affected_ids,
            queried_tables,
        )

    cases = {case["case"] for case in selected_cases if "case" in case}
    return run_concurrently({case: partial(run_case, case) for case in sorted(cases)})


@pytest.mark.parametrize("case", CASES)
def test_patching_matches_full_recompute_and_queries_only_required_tables(
    patched, case
):
    *tables, affected_ids, queried_tables = patched[case].result()
    baseline, patches, expected = (
        {row["purchase_id"]: row for row in table.to_pylist()} for table in tables
    )
    assert baseline != expected and tables[1].num_rows == len(patches) < len(expected)
    assert patches.keys() <= affected_ids
    assert {key: patches.get(key) or baseline[key] for key in expected} == expected
    assert queried_tables == CASES[case][1]


def test_empty_diffs_produce_no_patch(spark, messy_dir):
    tables = Tables.from_parquet(spark, messy_dir)
    diffs = {name: tables[name].limit(0) for name in ("activity", "activity_log")}
    assert (
        recompute_affected_evidence(tables, DEFAULT_SETTINGS, diffs, lambda _: 1 / 0)
        is None
    )


def test_recent_changes_resolve_to_purchases_using_only_extracts(
    spark, messy_dir, tmp_path
):
    tables = Tables.from_parquet(spark, messy_dir)
    extracted = Extracts(spark, tmp_path).catch_up(tables, DEFAULT_SETTINGS)
    ids = ids_changed_since(extracted, tables, DEFAULT_SETTINGS.today - RECENT_WINDOW)
    expected = fetch_arrow(
        load_duckdb(messy_dir),
        f"SELECT purchase_id FROM ({render_plain_sql('changed_purchases')})",
    )
    assert expected.num_rows > 0
    assert_tables_equal(
        tables.purchase.select("purchase_id").intersect(ids).toArrow(), expected
    )
    assert not any(
        "relation.parquet" in file or "purchase.parquet" in file
        for file in ids.inputFiles()
    )
    assert ids_changed_since(
        extracted, tables, DEFAULT_SETTINGS.today + timedelta(50_000)
    ).isEmpty()
