"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), with per-document pooling.

Every word has a sparse random index vector derived from its hash. A word's vector is the sum of the
index vectors of its neighbours over the whole corpus. The sums are integers, so each task computes
a partial aggregate and the result does not depend on how the corpus is partitioned.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderline.llm.arrays import (
    WHITESPACE,
    Ragged,
    build_byte_table,
    hash_words,
    mix64,
)
from tenderline.llm.frames import select_id_and_text
from tenderline.llm.tasks import Columns, map_partitions

# Preserve case and punctuation, which are strong quality signals.
WORD_BYTE_TABLE = build_byte_table(WHITESPACE, fold_case=False)

POOLING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class VectorShape:
    """Embedding size and context window. Hashing words into `rows` buckets bounds model size for any corpus."""

    rows: int = 1 << 15
    dimensions: int = 64
    window: int = 2


def fit_word_vectors(docs: DataFrame, shape: VectorShape = VectorShape()) -> np.ndarray:
    """Fit a unit vector for each row of the hashed vocabulary on all of `docs`. Unused rows are zero."""

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        sums = np.zeros((shape.rows, shape.dimensions), np.int64)
        for batch in batches:
            add_contexts(sums, hash_words(batch["text"], WORD_BYTE_TABLE), shape.window)
        used_rows = np.flatnonzero(sums.any(axis=1))
        yield used_rows, *np.ascontiguousarray(sums[used_rows].T)

    dim_cols = [f"d{i}" for i in range(shape.dimensions)]
    schema = ", ".join(["row int", *(f"{name} bigint" for name in dim_cols)])
    partial_sums = map_partitions(
        select_id_and_text(docs).select("text"), sum_contexts, schema
    )
    used_rows, *sums = (
        column.to_numpy()
        for column in partial_sums.groupBy("row").sum(*dim_cols).toArrow().columns
    )

    vectors = np.zeros((shape.rows, shape.dimensions), np.float32)
    if len(used_rows):
        # Frequent words co-occur with everything, so mean-centre the vectors to remove that shared component.
        unit_vectors = _l2_normalize(np.column_stack(sums))
        vectors[used_rows] = _l2_normalize(
            unit_vectors - unit_vectors[used_rows.argsort()].mean(axis=0)
        )
    return vectors


def add_contexts(sums: np.ndarray, words: Ragged, window: int) -> None:
    """Add to each word's row of `sums` the index vectors of the words within `window` in the same text.

    An index vector has one +1 and one -1, at different positions for left and right neighbours.
    """
    num_rows, num_dims = sums.shape
    flat_offsets = _hash_to_rows(words, num_rows) * num_dims
    text_ids = words.owners
    hashes = mix64(words.values)
    indices = [
        ((hashes >> shift & 0xFFFF) * num_dims >> 16).view(np.int64)
        for shift in (0, 16, 32, 48)
    ]
    for distance in range(1, window + 1):
        left = np.flatnonzero(text_ids[:-distance] == text_ids[distance:])
        right = left + distance
        for centre, neighbour, (plus_dims, minus_dims) in (
            (left, right, indices[:2]),
            (right, left, indices[2:]),
        ):
            row_starts = flat_offsets[centre]
            np.add.at(sums.ravel(), row_starts + plus_dims[neighbour], 1)
            np.subtract.at(sums.ravel(), row_starts + minus_dims[neighbour], 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, all zeros if the text has no words.

    The features are the mean and standard deviation of its word vectors, the norm of the mean, the mean
    dot product of adjacent vectors (which detects repetitive text), and the log word count.
    """
    words = hash_words(texts, WORD_BYTE_TABLE)
    sums, sum_squares = np.zeros((2, len(words), vectors.shape[1]))
    dot_products = np.zeros((len(words), 1))
    for text_id, rows in enumerate(
        Ragged(_hash_to_rows(words, len(vectors)), words.bounds)
    ):
        for start in range(0, len(rows), POOLING_BATCH_SIZE):
            batch_with_overlap = vectors.take(
                rows[start : start + POOLING_BATCH_SIZE + 1], axis=0
            )
            batch = batch_with_overlap[:POOLING_BATCH_SIZE]
            sums[text_id] += np.einsum("wd->d", batch)
            sum_squares[text_id] += np.einsum("wd,wd->d", batch, batch)
            dot_products[text_id] += np.einsum(
                "wd,wd->", batch_with_overlap[:-1], batch_with_overlap[1:]
            )
    counts = np.maximum(words.sizes, 1)[:, None]
    means = sums / counts
    stddevs = np.sqrt(np.maximum(sum_squares / counts - means**2, 0))
    scalar_features = [
        np.linalg.norm(means, axis=1),
        dot_products / counts,
        np.log1p(words.sizes),
    ]
    return np.column_stack([means, stddevs, *scalar_features]).astype(np.float32)


def _hash_to_rows(words: Ragged, num_rows: int) -> np.ndarray:
    return ((words.values >> 32) * num_rows >> 32).view(np.int64)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
