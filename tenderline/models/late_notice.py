"""Predict the probability that a tender notice is published after its planned date."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import holds, zero_if_null
from tenderline.functions.purchases import is_single_supplier
from tenderline.models.linear import category, fit_ridge, log_magnitude
from tenderline.operators.amounts import get_purchases_with_amounts
from tenderline.sources.tables import Tables

FEATURES = ("owner", "method", "magnitude", "time_allowed")
TYPICAL_DAYS_ALLOWED = 60


def build_notice_features(tables: Tables, split_date: date) -> DataFrame:
    """Return the planned notices with their features. `is_past` flags those published before `split_date`."""
    creation_times = tables.activity.select(
        F.col("activity_id").alias("purchase_id"), "created_at"
    )
    planned_date = F.col("limit_date")
    published_date = F.col("publishing_date")
    return (
        get_purchases_with_amounts(tables)
        .where(~is_single_supplier() & planned_date.isNotNull())
        .join(creation_times, "purchase_id", "left")
        .select(
            "purchase_id",
            (published_date > planned_date).alias("is_late"),
            holds(published_date < split_date).alias("is_past"),
            category(F.col("owner_code")).alias("owner"),
            category(F.col("placing_method")).alias("method"),
            log_magnitude(F.col("amount")).alias("magnitude"),
            _log_time_ratio(F.datediff(planned_date, F.to_date("created_at"))).alias(
                "time_allowed"
            ),
        )
    )


def train(notices: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the `is_past` rows of `build_notice_features`."""
    train_df = notices.where("is_past").withColumn(
        "label", F.col("is_late").cast("double")
    )
    estimator = LogisticRegression(family="binomial", tol=1e-5)
    return fit_ridge(
        train_df, FEATURES, estimator, penalty=1.0, prior_labels=[0.0, 1.0]
    )


def score(model: PipelineModel, notices: DataFrame) -> DataFrame:
    """Return `late_probability` for the notices not flagged `is_past`, with the actual outcome where known."""
    late_probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    predictions = model.transform(notices.where("NOT is_past"))
    return predictions.select(
        "purchase_id", "is_late", late_probability.alias("late_probability")
    )


def _log_time_ratio(days: Column) -> Column:
    """Return the log of `days` over the typical value, clipping the ratio to [0.25, 4] in case of mistyped years."""
    ratio = days / TYPICAL_DAYS_ALLOWED
    return zero_if_null(
        F.ln(F.when(ratio < 0.25, 0.25).when(ratio > 4, 4.0).otherwise(ratio))
    )
