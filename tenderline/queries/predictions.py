"""Predictions based on historical purchases. The models train on data from before the current year."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tenderline.models import approval_time, calibration, late_notice
from tenderline.models.linear import load_or_train_model
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.settings import Settings
from tenderline.sources.scratch import materialize, scratch_path
from tenderline.sources.tables import Tables


def late_notice_model(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each current-year or upcoming notice is published late.

    Loads the model from `model_path` if it exists; otherwise trains one and saves it there.
    """
    features_df = late_notice.build_notice_features(
        Tables.from_parquet(spark, folder), _get_year_start(settings)
    )
    path = model_path or scratch_path(spark, "model")
    return late_notice.score(
        load_or_train_model(spark, path, lambda: late_notice.train(features_df)),
        features_df,
    )


def approval_time_model(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the approval time, in working days, of each request created in the current year.

    Loads the model from `model_path` if it exists; otherwise trains one and saves it there.
    """
    tables = Tables.from_parquet(spark, folder)
    features_df = materialize(
        approval_time.build_approval_features(tables, _get_year_start(settings)),
        "approvals",
    )
    path = model_path or scratch_path(spark, "model")
    model = load_or_train_model(spark, path, lambda: approval_time.train(features_df))
    return approval_time.predict(model, features_df)


def calibrated_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate a date and an 80% prediction interval for each open milestone, calibrated on past actuals."""
    return calibration.build_forecast_intervals(
        Tables.from_parquet(spark, folder), settings
    )


def calibration_backtest(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    days_back: int = 120,
) -> DataFrame:
    """Backtest the prediction intervals as of `days_back` days ago, and return their coverage by card."""
    cutoff = settings.today - timedelta(days_back)
    return calibration.backtest(Tables.from_parquet(spark, folder), settings, cutoff)


def _get_year_start(settings: Settings) -> date:
    return date(settings.today.year, 1, 1)
