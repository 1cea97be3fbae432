"""Train a quality classifier on labelled documents and score texts using only their words."""

import io
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.llm.arrays import Ragged, utf8_bytes
from tenderline.llm.frames import select_id_and_text
from tenderline.llm.network import Network, TrainingConfig, fit_network
from tenderline.llm.tasks import Columns, map_slices
from tenderline.llm.word_vectors import VectorShape, fit_word_vectors, pool_word_vectors
from tenderline.operators.relational import pick_one
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MODEL_FILE = "quality_model.npz"


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Word vectors and a classifier network. The model size depends only on its configuration."""

    vectors: np.ndarray
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the full text is high quality, for each row.

        Null texts and texts without words get the score of an empty text. Identical texts get identical
        scores, other columns are ignored, and empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            model = broadcast_model.value
            return batch["doc_id"], model.network.probabilities(
                pool_word_vectors(batch["text"], model.vectors)
            )

        return map_slices(
            select_id_and_text(docs), score_batch, "doc_id bigint, score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory `path`, which must not already contain one."""
        np.savez(buffer := io.BytesIO(), vectors=self.vectors, **asdict(self.network))
        HadoopFolder(spark, path).write(MODEL_FILE, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load the model that `save` wrote to `path`."""
        content = (
            spark.read.format("binaryFile")
            .load(f"{path}/{MODEL_FILE}")
            .first()["content"]
        )
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(arrays.pop("vectors"), Network(**arrays))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    shape: VectorShape = VectorShape(),
    training: TrainingConfig = TrainingConfig(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit word vectors on all of `docs`, then train the network on the labelled documents.

    `labels` has a `doc_id` and a `label` of 0 or 1. Other values and labels with no matching document
    are dropped. Rows that share an id become one example with their mean label. With no training
    examples, every text scores 0.5.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by id hash. Only their
            pooled vectors are collected to the driver.
    """
    vectors = fit_word_vectors(docs, shape)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        pooled = pool_word_vectors(batch["text"], broadcast_vectors.value)
        features = Ragged.of_sizes(pooled.ravel(), np.full(*pooled.shape)).to_binary()
        return batch["doc_id"], batch["label"], features

    texts = select_id_and_text(docs)
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    sampled = _sample_labels(
        materialize(valid_labels.join(texts, "doc_id", "left_semi"), "labels"),
        max_examples,
    )
    schema = "doc_id bigint, label double, features binary"
    featurized = map_slices(
        texts.join(F.broadcast(sampled), "doc_id"), extract_features, schema
    )
    examples = (
        pick_one(featurized, ["doc_id"], ["features"]).toArrow().sort_by("doc_id")
    )
    broadcast_vectors.destroy()

    features = utf8_bytes(examples["features"].combine_chunks()).values.view(np.float32)
    num_features = pool_word_vectors(pa.array([""]), vectors).size
    network = fit_network(
        features.reshape(-1, num_features), examples["label"].to_numpy(), training
    )
    return QualityModel(vectors, network)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample the `size` labels with the lowest id hashes, prefiltering to about twice that many before sorting."""
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labels.where(hash_fraction * labels.count() <= 2 * size + 100)
    return candidates.orderBy(hash_fraction, "doc_id").limit(size)
