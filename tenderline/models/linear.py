"""Feature, training and persistence helpers shared by the two linear models."""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import zero_if_null
from tenderline.sources.folders import HadoopFolder

NUM_HASHED_FEATURES = 2**15
TYPICAL_MAGNITUDE = 6.5


def category(code: Column) -> Column:
    """Cast a code to a categorical feature. Null or unseen codes contribute nothing to a prediction."""
    return code.cast("string")


def log_magnitude(amount: Column) -> Column:
    """Return log10 of `amount`, centred on a typical purchase, or 0 if the amount is unknown."""
    return zero_if_null(F.log10(amount) - TYPICAL_MAGNITUDE)


def fit_ridge(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    penalty: float,
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Fit `estimator` to predict the `label` column from `feature_cols`, hashed to a fixed-size vector.

    Two priors regularize small datasets and weaken as the data grows. `penalty` shrinks the weights,
    and `prior_labels` are added as pseudo-observations with null features, so that a model can be
    fitted even with no training data.
    """
    labels = F.explode(F.lit(list(prior_labels))).alias("label")
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(labels)
    train_df = (
        train_df.select(*feature_cols, "label")
        .unionByName(prior_df, allowMissingColumns=True)
        .persist()
    )
    try:
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        estimator = estimator.setParams(
            regParam=penalty / train_df.count(), standardization=False
        )
        return Pipeline(stages=[hasher, estimator]).fit(train_df)
    finally:
        train_df.unpersist()


def load_or_train_model(
    spark: SparkSession, path: str, train_fn: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model saved under `path`. If there is none, train one with `train_fn` and save it atomically."""
    folder = HadoopFolder(spark, path)
    if folder.holds("model"):
        return PipelineModel.load(f"{folder.path}/model")
    model = train_fn()
    with folder.publishing("model") as staging_path:
        model.save(staging_path)
    return model
