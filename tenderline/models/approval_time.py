"""Predict the approval time of a request in working days."""

from datetime import date
from math import log1p

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.purchases import amount_band
from tenderline.models.linear import category, fit_ridge, log_magnitude
from tenderline.operators.amounts import get_purchases_with_amounts
from tenderline.operators.events import Event, get_latest_event_dates
from tenderline.operators.relational import pick_one
from tenderline.operators.requests import get_all_requests
from tenderline.sources.tables import Tables
from tenderline.vocabulary import STATE_LEAD_DAYS, State

FEATURES = ("thread", "owner", "method", "band", "magnitude")


def build_approval_features(tables: Tables, split_date: date) -> DataFrame:
    """Return the requests with their features and the `actual_days` target.

    `is_past` flags requests created and approved before `split_date`, and `is_new` those created on
    or after it. A request with several parent purchases uses the one with the largest amount.
    """
    approval_dates = get_latest_event_dates(
        tables.activity_log, "request_id", agreed_date=Event.AGREED.value
    )
    purchases = get_purchases_with_amounts(tables).select(
        "purchase_id", "owner_code", "placing_method", "amount"
    )
    parent_purchases = tables.hierarchy.to_children(
        purchases, "purchase_id", "request_id"
    )
    created_date = F.col("created_date")
    agreed_date = F.col("agreed_date")
    amount = F.col("amount")
    return (
        get_all_requests(tables.activity)
        .where(created_date.isNotNull())
        .join(approval_dates, "request_id", "left")
        .join(
            pick_one(parent_purchases, ["request_id"], ["amount", "purchase_id"]),
            "request_id",
            "left",
        )
        .select(
            "request_id",
            tables.calendar.between(created_date, agreed_date).alias("actual_days"),
            ((created_date < split_date) & (agreed_date < split_date)).alias("is_past"),
            (created_date >= split_date).alias("is_new"),
            category(F.col("thread_code")).alias("thread"),
            category(F.col("owner_code")).alias("owner"),
            category(F.col("placing_method")).alias("method"),
            category(amount_band(amount)).alias("band"),
            log_magnitude(amount).alias("magnitude"),
        )
    )


def train(requests: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the `is_past` rows of `build_approval_features`.

    The target is log-transformed because causes of delay are multiplicative. Predictions then
    approximate the median, which is robust to a few stalled requests.
    """
    train_df = requests.where("is_past").withColumn("label", F.log1p("actual_days"))
    estimator = LinearRegression(solver="l-bfgs", tol=1e-5)
    log_lead_days = log1p(STATE_LEAD_DAYS[State.DOCUMENTS])
    return fit_ridge(
        train_df, FEATURES, estimator, penalty=2.0, prior_labels=[log_lead_days]
    )


def predict(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Return `predicted_days` for the `is_new` rows of `build_approval_features`, with actuals where known."""
    predicted_days = F.round(F.greatest(F.expm1("prediction"), F.lit(0.0)), 4)
    predictions = model.transform(requests.where("is_new"))
    return predictions.select(
        "request_id", "actual_days", predicted_days.alias("predicted_days")
    )
