"""Tests that replay matches plain SQL run on manually reconstructed point-in-time tables."""

from datetime import date

import pyarrow as pa
import pytest

from tenderline import Tables, replay
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.plain_sql import render_plain_sql
from tests.support import (
    assert_tables_equal,
    with_read_counter,
    load_duckdb,
    fetch_arrow,
)

REWIND_SQL = """
    DELETE FROM activity WHERE (created_at < {day}) IS NOT TRUE;
    DELETE FROM lot_export WHERE (created_at < {day}) IS NOT TRUE;
    DELETE FROM forecast_history WHERE (created_at < {day}) IS NOT TRUE;
    DELETE FROM activity_log WHERE (logged_at < {day}) IS NOT TRUE;
    DELETE FROM financial_value WHERE (changed_at < {day}) IS NOT TRUE;
    UPDATE purchase SET publishing_date = NULL WHERE publishing_date >= {day};
    UPDATE purchase SET final_protocol_date = NULL WHERE final_protocol_date >= {day};
    UPDATE purchase SET finish_date = NULL, contract_end_date = NULL WHERE (finish_date < {day}) IS NOT TRUE;
    UPDATE activity SET fact_date = NULL WHERE fact_date >= {day};
    UPDATE request_reviewer SET approved_at = NULL, verdict = 0 WHERE approved_at >= {day};

    CREATE OR REPLACE TABLE lot_export AS
    SELECT lot_id, purchase_id AS lot_entity_id, created_at,
           if(publishing_date IS NULL, NULL, tender) AS tender,
           [struct_update(e, conclusion_times := [t FOR t IN e.conclusion_times IF t < {day}])
            FOR e IN examinations IF e IS NOT NULL] AS examinations
    FROM lot_export JOIN purchase USING (lot_entity_id);
    UPDATE purchase SET lot_entity_id = purchase_id;

    CREATE OR REPLACE TABLE activity_record AS
    SELECT log_id AS record_id, activity_id, code AS state_code, true AS is_last
    FROM activity_log JOIN code_list ON rtrim(new_value) = code::VARCHAR
    WHERE lower(rtrim(field_name)) = 'stateid' AND lower(rtrim(list_name)) = 'state'
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY logged_at DESC, log_id DESC) = 1;

    CREATE MACRO is_set(id, flag) AS coalesce((
        SELECT lower(rtrim(new_value)) IN ('1', 'true') FROM activity_log
        WHERE activity_id = id AND lower(rtrim(field_name)) = flag
        ORDER BY logged_at DESC, log_id DESC LIMIT 1
    ), false);
    UPDATE purchase SET is_approved_plan = is_set(purchase_id, 'isapprovedplan'),
                        is_approved_ave = is_set(purchase_id, 'isapprovedave'),
                        is_approved_curator = is_set(purchase_id, 'isapprovedcurator'),
                        is_approved_plan_purchase = is_set(purchase_id, 'isapprovedplanpurchase');
"""


def expected_rows_as_of(input_dir: str, day: date) -> pa.Table:
    connection = load_duckdb(input_dir)
    connection.sql(REWIND_SQL.format(day=f"DATE '{day}'"))
    statement = render_plain_sql("forecast_timeline").replace(
        str(DEFAULT_SETTINGS.today), str(day)
    )
    return fetch_arrow(
        connection, f"SELECT DATE '{day}' AS run_date, * FROM ({statement})"
    )


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_replay_matches_plain_sql_and_is_idempotent(
    spark, data_dir, messy_dir, tmp_path, tables
):
    input_dir, days = {
        "sample": (str(data_dir / "sf0.01"), [date(2020, 7, 1), date(2021, 4, 1)]),
        "messy": (messy_dir, [date(2021, 5, 21), date(2021, 5, 27)]),
    }[tables]
    replayed_df = replay(
        Tables.from_parquet(spark, input_dir), DEFAULT_SETTINGS, days, str(tmp_path)
    )
    expected = [expected_rows_as_of(input_dir, day) for day in days]
    assert all(table.num_rows for table in expected)
    assert_tables_equal(replayed_df.toArrow(), pa.concat_tables(expected))

    rerun_df = replay(
        Tables.from_parquet(spark, "/nowhere"), DEFAULT_SETTINGS, days, str(tmp_path)
    )
    assert sorted(rerun_df.inputFiles()) == sorted(replayed_df.inputFiles())


def test_log_history_and_edge_scan_counts_do_not_grow_with_replay_days(
    spark, messy_dir, tmp_path
):
    """Every row in the instrumented tables is duplicated, and the first replay date precedes all of them."""
    tables = Tables.from_parquet(spark, messy_dir)
    days = [date(1900, 1, 1), date(2021, 5, 10), date(2021, 5, 24)]
    expected_scans = {"activity_log": 2, "forecast_history": 1, "activity_relation": 1}
    instrumented = {
        name: with_read_counter(tables[name].union(tables[name]))
        for name in expected_scans
    }
    input_tables = tables.replace(
        **{name: df for name, (df, _) in instrumented.items()}
    )
    replayed_df = replay(input_tables, DEFAULT_SETTINGS, days, str(tmp_path))
    assert_tables_equal(
        replayed_df.toArrow(),
        pa.concat_tables(expected_rows_as_of(messy_dir, day) for day in days),
    )
    assert {
        name: counter.value / (2 * tables[name].count())
        for name, (_, counter) in instrumented.items()
    } == expected_scans
