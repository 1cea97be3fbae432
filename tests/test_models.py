"""Tests that evaluate the models on held-out data."""

from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from statistics import median

import pytest

from tenderline.functions.calendar import WorkCalendar
from tenderline.models import calibration, late_notice
from tenderline.models.linear import load_or_train_model
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.queries.plain_sql import render_plain_sql
from tenderline.queries.predictions import (
    approval_time_model,
    calibrated_forecast,
    calibration_backtest,
    late_notice_model,
)
from tenderline.sources.tables import Tables
from tests.support import (
    assert_tables_equal,
    load_duckdb,
    fetch_arrow,
    run_concurrently,
)

SPLIT_DAY = date(2021, 1, 1)

APPROVAL_DAYS_SQL = f"""
    SELECT activity_id AS request_id, created_at, agreed,
           if(agreed IS NULL, NULL, (
               SELECT count(*) FROM work_calendar
               WHERE working_date = calendar_date
                 AND calendar_date > created_at::DATE AND calendar_date <= agreed
           ))::INT AS actual_days
    FROM activity
    LEFT JOIN (
        SELECT activity_id, max(day) AS agreed FROM ({render_plain_sql("state_changes")})
        WHERE new_text = '999' GROUP BY ALL
    ) USING (activity_id)
    WHERE lower(rtrim(kind)) = 'request'
"""


def refuse_to_train():
    raise AssertionError("the saved model was not used")


def late_notices_rank_above_punctual_ones(spark, sample, messy, home):
    predictions = late_notice_model(spark, sample).toArrow().to_pandas().dropna()
    is_late = predictions.is_late.astype(bool)
    mean_rank = predictions.late_probability.rank()[is_late].mean()
    assert len(predictions) >= 1000
    assert (mean_rank - (is_late.sum() + 1) / 2) / (~is_late).sum() >= 0.8


def every_notice_is_scored_and_the_same_by_a_saved_model(spark, sample, messy, home):
    predictions = late_notice_model(spark, messy, model_path=home).toArrow()
    expected = fetch_arrow(
        load_duckdb(messy),
        "SELECT purchase_id, publishing_date > limit_date AS is_late FROM purchase "
        "WHERE placing_method IS DISTINCT FROM 7 AND limit_date IS NOT NULL "
        "AND (publishing_date < '2021-01-01') IS NOT TRUE",
    )
    assert_tables_equal(predictions.drop(["late_probability"]), expected)
    assert all(
        0 <= probability <= 1
        for probability in predictions["late_probability"].to_pylist()
    )
    load_or_train_model(spark, home, refuse_to_train)
    assert_tables_equal(
        late_notice_model(spark, messy, model_path=home).toArrow(), predictions
    )


def the_scored_labels_play_no_role(spark, sample, messy, home):
    def train_and_score(tables: Tables):
        features_df = late_notice.build_notice_features(tables, SPLIT_DAY)
        return (
            late_notice.score(late_notice.train(features_df), features_df)
            .drop("is_late")
            .toArrow()
        )

    tables = Tables.from_parquet(spark, messy)
    masked_df = tables.purchase.selectExpr(
        "* EXCEPT (publishing_date)",
        "if(year(publishing_date) < 2021, publishing_date, NULL) AS publishing_date",
    )
    assert_tables_equal(
        train_and_score(tables.replace(purchase=masked_df)), train_and_score(tables)
    )


def approval_times_beat_the_training_median(spark, sample, messy, home):
    train_sql = f"FROM ({APPROVAL_DAYS_SQL}) WHERE created_at < '{SPLIT_DAY}' AND agreed < '{SPLIT_DAY}'"
    (train_median,) = (
        load_duckdb(sample).sql(f"SELECT median(actual_days) {train_sql}").fetchall()[0]
    )
    predictions = approval_time_model(spark, sample).toArrow().to_pandas().dropna()
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert mae <= 0.85 * (predictions.actual_days - train_median).abs().mean()


def every_new_request_is_predicted_and_the_same_by_a_saved_model(
    spark, sample, messy, home
):
    predictions = approval_time_model(spark, messy, model_path=home).toArrow()
    expected_sql = f"SELECT request_id, actual_days FROM ({APPROVAL_DAYS_SQL}) WHERE created_at >= '2021-01-01'"
    assert_tables_equal(
        predictions.drop(["predicted_days"]),
        fetch_arrow(load_duckdb(messy), expected_sql),
    )
    assert all(0 <= days < 1000 for days in predictions["predicted_days"].to_pylist())
    load_or_train_model(spark, home, refuse_to_train)
    assert_tables_equal(
        approval_time_model(spark, messy, model_path=home).toArrow(), predictions
    )


def about_four_in_five_ranges_hold(spark, sample, messy, home):
    metrics = calibration_backtest(spark, sample).toArrow().to_pandas()
    assert metrics.forecasts.sum() >= 2000
    assert metrics.unjudged.sum() > 0 and metrics.abandoned.sum() > 0
    weighted_means = (
        metrics.mul(metrics.forecasts, axis=0).sum() / metrics.forecasts.sum()
    )
    assert weighted_means.share_in_range == pytest.approx(0.8, abs=0.06)
    assert weighted_means.share_by_likely_date == pytest.approx(0.5, abs=0.06)
    large_sample_cards = metrics[metrics.forecasts >= 200]
    assert len(large_sample_cards) >= 5
    assert list(large_sample_cards.share_in_range) == pytest.approx(
        [0.8] * len(large_sample_cards), abs=0.1
    )


def every_open_milestone_gets_an_ordered_range(spark, sample, messy, home):
    forecast = calibrated_forecast(spark, messy).toArrow()
    query = (
        "SELECT purchase_id, card_id, estimated_date AS rule_date "
        f"FROM ({render_plain_sql('forecast_timeline')}) WHERE date_type = 2"
    )
    assert_tables_equal(
        forecast.select(["purchase_id", "card_id", "rule_date"]),
        fetch_arrow(load_duckdb(messy), query),
    )
    assert set(forecast["basis"].to_pylist()) >= {"learned", "pooled", "bypassed"}
    for row in forecast.to_pylist():
        earliest, likely, latest = (
            row[f"{name}_date"] for name in calibration.QUANTILES
        )
        if row["basis"] == "bypassed":
            assert (earliest, likely, latest) == (None, row["rule_date"], None)
        else:
            assert DEFAULT_SETTINGS.today < earliest <= likely <= latest


def no_milestone_is_dated_before_one_that_it_follows(spark, sample, messy, home):
    forecast = (
        calibrated_forecast(spark, sample)
        .where("basis != 'bypassed'")
        .toArrow()
        .to_pandas()
    )
    for prev_id, next_id in pairwise([1, 4, 7, 9, 10, 11, 16, 22, 23, 26, 27, 30, 32]):
        pairs = forecast[forecast.card_id == prev_id].merge(
            forecast[forecast.card_id == next_id], on="purchase_id"
        )
        assert len(pairs) > 0
        for name in calibration.QUANTILES:
            assert (pairs[f"{name}_date_x"] <= pairs[f"{name}_date_y"]).all()
    duration_deltas = (pairs.likely_date_y - pairs.likely_date_x) - (
        pairs.rule_date_y - pairs.rule_date_x
    )
    assert abs(median(duration_deltas)) < timedelta(10)


def every_past_day_counts_however_old_or_short_its_spell(spark, sample, messy, home):
    calendar = WorkCalendar(
        {date(2015, 1, 1) + timedelta(offset): True for offset in range(4000)}
    )
    cards = [(1, date(2015, 3, 4), None), (4, date(2015, 3, 5), None)]
    progress_df = spark.createDataFrame(
        [(7, cards, date(2015, 3, 1), date(2015, 1, 1))],
        "owner_code int, cards array<struct<card_id: int, fact_date: date, rule_date: date>>, "
        "begun_on date, planned_end date",
    )
    waits_df = calibration.count_remaining_waits(
        progress_df, calendar, DEFAULT_SETTINGS.today, calibration.CalibrationConfig()
    )
    actual_df = waits_df.where("has_ended AND count = 1").select(
        "card_id", "after_card_id", "days"
    )
    expected = [
        (1, 0, 1),
        (1, 0, 2),
        (1, 0, 3),
        (4, 0, 2),
        (4, 0, 3),
        (4, 0, 4),
        (4, 1, 1),
    ]
    assert sorted(actual_df.collect()) == expected


SCENARIOS = [
    about_four_in_five_ranges_hold,
    every_open_milestone_gets_an_ordered_range,
    no_milestone_is_dated_before_one_that_it_follows,
    every_past_day_counts_however_old_or_short_its_spell,
    late_notices_rank_above_punctual_ones,
    every_notice_is_scored_and_the_same_by_a_saved_model,
    the_scored_labels_play_no_role,
    approval_times_beat_the_training_median,
    every_new_request_is_predicted_and_the_same_by_a_saved_model,
]


@pytest.fixture(scope="module")
def played(selected_cases, spark, data_dir, messy_dir, tmp_path_factory):
    def prepare_scenario(scenario):
        model_path = str(tmp_path_factory.mktemp("model"))
        return partial(scenario, spark, str(data_dir / "sf0.1"), messy_dir, model_path)

    return run_concurrently(
        {case["scenario"]: prepare_scenario(**case) for case in selected_cases}
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_model_scenario(played, scenario):
    played[scenario].result()
