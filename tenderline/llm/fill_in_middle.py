"""Build fill-in-the-middle (FIM) training examples (Bavarian et al., 2022).

Texts are stored once as `seekable` frames and can be split differently for each epoch. Split points and
format depend only on the seed and document id, so task retries are deterministic. Only the one or two
frames containing a split point are decompressed; the rest pass through unchanged. No shuffle is needed.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import any_of, named, zero_if_null
from tenderline.llm.seekable import Codec, SeekableText
from tenderline.llm.tasks import Columns, map_slices

PLAIN_FORM = "plain"
PREFIX, MIDDLE, SUFFIX = range(3)
FIM_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

METADATA_SCHEMA = "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint"


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for generating FIM examples.

    Attributes:
        seed: Random seed for split points and formats.
        percent: Percentage of texts converted to FIM examples.
        spm_percent: Percentage of FIM examples in suffix-prefix-middle order.
        sentinels: Tokens inserted before the prefix, middle and suffix, respectively.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")


def build_infilling_examples(
    compressed_docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Build one example per output row of `seekable.compress_texts`, whose markers must include the sentinels.

    Each text is split at two unit boundaries, and any of the three parts may be empty. It stays 'plain' if
    it is null or empty, contains a sentinel, has a null id or is not sampled. Rows with the same id get the
    same random values, so duplicate rows produce duplicate examples. Empty input returns no rows.

    Returns:
        `doc_id`; the text's `n_units`; the `form`, 'plain', 'psm' or 'spm'; the lengths in code points of the
        first two parts as `prefix_chars` and `middle_chars`, null if plain; and the example as `frames`, which
        `seekable.decompress_texts` decodes to text.
    """
    hashed_docs = compressed_docs.select(
        "doc_id",
        "markers",
        "frames",
        "units",
        "chars",
        zero_if_null(F.try_element_at("units", F.lit(-1))).alias("n_units"),
        F.sha2(
            F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
        ).alias("lot"),
    )
    split_points = [_random_uint32(index) % (F.col("n_units") + 1) for index in (0, 1)]
    split_cols = named(
        form=_choose_form(config),
        first_cut=F.least(*split_points),
        second_cut=F.greatest(*split_points),
    )
    with_splits = hashed_docs.select(
        "doc_id", "n_units", "frames", "units", "chars", *split_cols
    )
    batch_fn = partial(_rearrange_batch, sentinels=config.sentinels)
    return map_slices(with_splits, batch_fn, f"{METADATA_SCHEMA}, frames array<binary>")


def compute_digests(
    examples: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Replace the frames from `build_infilling_examples` with two SHA-256 digests, computed frame by frame.

    `output_sha256` is the digest of the example. `restored_sha256` is the digest of the text reconstructed
    from only the example and its `form`, so it can be used to verify that the split was lossless.
    """
    sentinels = [sentinel.encode() for sentinel in config.sentinels]

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        codec = Codec()
        output_digests = []
        restored_digests = []
        for form, frames in zip(batch["form"].to_pylist(), batch["frames"].to_pylist()):
            output_digests.append(_hash_frames(frames, codec))
            restored_frames = (
                frames
                if form == PLAIN_FORM
                else _split_by_sentinels(frames, sentinels, codec)
            )
            restored_digests.append(_hash_frames(restored_frames, codec))
        return *batch.drop_columns("frames").columns, output_digests, restored_digests

    projected = examples.select(
        "doc_id", "n_units", "form", "prefix_chars", "middle_chars", "frames"
    )
    return map_slices(
        projected,
        digest_batch,
        f"{METADATA_SCHEMA}, output_sha256 string, restored_sha256 string",
    )


def _random_uint32(index: int) -> Column:
    """Extract the 32-bit integer at `index` from the document's seeded hash column, `lot`."""
    return F.conv(F.substring("lot", 8 * index + 1, 8), 16, 10).cast("bigint")


def _choose_form(config: InfillingConfig) -> Column:
    missing_marker_error = F.raise_error(
        "the texts were stored without looking for these sentinels"
    )
    has_sentinel = any_of(
        F.coalesce(F.col("markers")[sentinel], missing_marker_error)
        for sentinel in config.sentinels
    )
    is_sampled = (
        ~has_sentinel
        & (F.col("n_units") > 0)
        & (_random_uint32(2) % 100 < config.percent)
    )
    order = F.when(_random_uint32(3) % 100 < config.spm_percent, "spm").otherwise("psm")
    return F.when(is_sampled, order).otherwise(PLAIN_FORM)


def _rearrange_batch(batch: pa.RecordBatch, sentinels: tuple[str, ...]) -> Columns:
    codec = Codec()
    sentinel_frames = [codec.compress(sentinel.encode()) for sentinel in sentinels]

    def build_example(row: dict) -> tuple[int | None, int | None, list[bytes]]:
        if row["form"] == PLAIN_FORM:
            return None, None, row["frames"]
        text = SeekableText(row["frames"], row["units"], row["chars"])
        head, suffix = text.split(row["second_cut"], codec)
        prefix, middle = head.split(row["first_cut"], codec)
        parts = [
            [sentinel, *part.frames]
            for sentinel, part in zip(sentinel_frames, (prefix, middle, suffix))
        ]
        frames = [frame for part in FIM_ORDERS[row["form"]] for frame in parts[part]]
        return prefix.chars[-1], head.chars[-1] - prefix.chars[-1], frames

    example_cols = map(list, zip(*map(build_example, batch.to_pylist())))
    return batch["doc_id"], batch["n_units"], batch["form"], *example_cols


def _split_by_sentinels(
    frames: list[bytes], sentinels: list[bytes], codec: Codec
) -> list[bytes]:
    """Return the frames following each sentinel, in `sentinels` order. Each sentinel must be a separate frame."""
    frames_by_sentinel: dict[bytes, list[bytes]] = {
        sentinel: [] for sentinel in sentinels
    }
    current_part = []
    for frame in frames:
        if (content := codec.decompress(frame)) in sentinels:
            current_part = frames_by_sentinel[content]
        else:
            current_part.append(frame)
    return [frame for sentinel in sentinels for frame in frames_by_sentinel[sentinel]]


def _hash_frames(frames: Iterable[bytes], codec: Codec) -> str:
    digest = sha256()
    for frame in frames:
        digest.update(codec.decompress(frame))
    return digest.hexdigest()
