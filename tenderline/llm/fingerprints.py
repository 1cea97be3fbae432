"""Compute fingerprints that allow two texts to be aligned without access to the originals.

A fingerprint holds the text's length and digest, followed by the position and hash of each of its
`syncmers`. Identical texts have identical fingerprints. Similarity (`likeness`) is the fraction of both
texts covered by matched anchors, and is 1 for identical texts. It drops in proportion to the amount of
replaced text and is barely affected by reordered passages.

Null texts are treated as empty, and invalid UTF-8 is replaced with U+FFFD. A text too short to have an
anchor matches only exact duplicates. Texts are processed in full, in chunks. The worst case is a single
repeated character, where every position is an anchor and uses about 60 bytes of memory.
Every function returns one row per input row, including duplicates, reads only the specified columns,
and requires no shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tenderline.llm.frames import valid_text
from tenderline.llm.syncmers import SyncmerConfig, compare_batch
from tenderline.llm.tasks import Columns, map_with_passthrough

PASSAGES_TYPE = "array<struct<start: bigint, other_start: bigint, length: bigint>>"


def fingerprint_texts(
    df: DataFrame,
    other_cols: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    config: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Compute `n_chars` and `fingerprint` for each `text`, passing through the `keep` columns.

    Each text column in `other_cols` is compared with `text`, adding `<name>_fingerprint`,
    `<name>_likeness` and `<name>_passages` as described in `compare_fingerprints`.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        # Concatenate the columns so that a text repeated across columns of nearby rows is processed only once.
        fingerprints = config.fingerprints(pa.concat_arrays(batch.columns))
        base, *others = (
            fingerprints.slice(start, len(batch))
            for start in range(0, len(fingerprints), len(batch))
        )
        comparison_cols = [
            column
            for other in others
            for column in (other, *compare_batch(base, other))
        ]
        return pc.utf8_length(batch.column(0)), base, *comparison_cols

    field_suffixes = (
        "fingerprint string",
        "likeness double",
        f"passages {PASSAGES_TYPE}",
    )
    comparison_fields = [
        f"{name}_{suffix}" for name in other_cols for suffix in field_suffixes
    ]
    schema = ", ".join(["n_chars bigint, fingerprint string", *comparison_fields])
    return map_with_passthrough(
        df,
        keep,
        [valid_text(name) for name in ("text", *other_cols)],
        fingerprint_batch,
        schema,
    )


def compare_fingerprints(
    pairs: DataFrame,
    base_col: str,
    other_col: str,
    keep: Sequence[str] = ("doc_id",),
    config: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Compute the similarity (`likeness`) of two stored fingerprint columns, passing through the `keep` columns.

    `passages` lists the spans the texts are known to share: `length` code points from the zero-based offsets
    `start` and `other_start`. The true match may extend up to k - s - 1 further on either side. A null
    fingerprint is treated as the fingerprint of an empty text.
    """

    def compare_pairs(batch: pa.RecordBatch) -> Columns:
        (empty_fingerprint,) = config.fingerprints(pa.array([""]))
        return compare_batch(
            *(column.fill_null(empty_fingerprint) for column in batch.columns)
        )

    return map_with_passthrough(
        pairs,
        keep,
        [pairs[base_col], pairs[other_col]],
        compare_pairs,
        f"likeness double, passages {PASSAGES_TYPE}",
    )
