"""Approximate aggregates stay within their documented error bounds."""

from math import ceil, floor

import pytest

from tenderline.queries.plain_sql import render_plain_sql
from tenderline.queries.reports import (
    approx_active_counts,
    approx_hot_keys,
    approx_lead_time_quantiles,
)
from tests.support import load_duckdb, collect_records


@pytest.fixture(params=["sample", "messy"])
def inputs(request, spark, cramped_spark, data_dir, messy_dir):
    return (
        (spark, str(data_dir / "sf0.1"))
        if request.param == "sample"
        else (cramped_spark, messy_dir)
    )


def test_quantile_rank_error_is_within_one_percent(inputs):
    exact = load_duckdb(inputs[1]).sql(f"""
        SELECT c.code, date_trunc('month', day)::DATE, list_sort(list(epoch(logged_at - created_at) / 3600))
        FROM ({render_plain_sql("state_changes")}) l
        JOIN activity USING (activity_id)
        JOIN code_list c ON c.list_name = 'state' AND c.code::VARCHAR = new_text
        WHERE day IS NOT NULL AND created_at IS NOT NULL
        GROUP BY ALL
        """)
    exact_hours = {(state, month): values for state, month, values in exact.fetchall()}
    for row in collect_records(approx_lead_time_quantiles(*inputs)):
        values = exact_hours.pop((row["state_code"], row["log_month"]))
        assert row["entries"] == len(values)
        assert row["p50_hours"] <= row["p90_hours"] <= row["p99_hours"]
        for percentile in (50, 90, 99):
            lower_bound = values[
                max(floor((percentile - 1) * len(values) / 100), 1) - 1
            ]
            upper_bound = values[ceil((percentile + 1) * len(values) / 100) - 1]
            assert (
                lower_bound - 1e-6 <= row[f"p{percentile}_hours"] <= upper_bound + 1e-6
            )
    assert not exact_hours


def test_distinct_counts_are_within_five_percent(inputs):
    exact = load_duckdb(inputs[1]).sql(f"""
        WITH seen AS (SELECT DISTINCT day, activity_id, account FROM ({render_plain_sql("log")}))
        SELECT d.day, count(DISTINCT activity_id), count(DISTINCT account)
        FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day BETWEEN d.day - 29 AND d.day
        GROUP BY ALL
        """)
    exact_counts = {day: counts for day, *counts in exact.fetchall()}
    for row in collect_records(approx_active_counts(*inputs)):
        estimates = [row["active_activities"], row["active_accounts"]]
        assert estimates == pytest.approx(
            exact_counts.pop(row["log_date"]), rel=0.05, abs=2
        )
    assert not exact_counts


def test_heavy_hitters_have_no_false_negatives_or_false_positives(inputs):
    connection = load_duckdb(inputs[1])
    (total_rows,) = connection.sql("SELECT count(*) FROM activity_log").fetchall()[0]
    exact = connection.sql(
        "SELECT 'activity', activity_id::VARCHAR, count(*) FROM activity_log GROUP BY ALL UNION ALL "
        "SELECT 'account', lower(rtrim(account)), count(*) FROM activity_log GROUP BY ALL"
    )
    exact_counts = {
        (dimension, key): count
        for dimension, key, count in exact.fetchall()
        if key is not None
    }
    approx_counts = {
        (dimension, key): count
        for dimension, key, count in approx_hot_keys(*inputs).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.0025 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total_rows
