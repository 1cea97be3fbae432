"""Store texts as sequences of independent Zstandard frames, with random access by unit.

A unit is a run of ASCII letters, or any other single code point. Each text is indexed by the cumulative
number of unit starts and code points at the end of each frame. Seeking to a unit therefore decompresses
only one frame, regardless of text length. Concatenated frames form a standard Zstandard stream.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import constant_array
from tenderline.llm.arrays import Ragged, concat_ranges, prefix_sums, utf8_bytes
from tenderline.llm.frames import select_id_and_text, valid_text
from tenderline.llm.tasks import Columns, map_slices

FRAME_BYTES = 16 << 10
MAX_UTF8_CHAR_BYTES = 4

STORED_SCHEMA = """doc_id bigint, markers map<string, boolean>,
    frames array<binary>, units array<bigint>, chars array<bigint>"""


class Codec:
    """Compresses and decompresses single frames. Each task needs its own instance."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor().compress
        self.decompress = zstandard.ZstdDecompressor().decompress


@dataclass(frozen=True)
class SeekableText:
    """A compressed text or a slice of one. Counts are cumulative from the start of the full text."""

    frames: list[bytes]
    units: list[int]
    chars: list[int]

    def split(self, unit: int, codec: Codec) -> tuple["SeekableText", "SeekableText"]:
        """Split the text before the zero-based index `unit`, decompressing only the frame that contains it."""
        index = bisect_right(self.units, unit)
        if index == len(self.frames):
            return self, SeekableText([], [], [])
        content = codec.decompress(self.frames[index])
        # A frame may start mid-unit, so index its units from the end.
        offset = np.flatnonzero(_is_unit_start(np.frombuffer(content, np.uint8)))[
            unit - self.units[index]
        ]
        head, tail = content[:offset], content[offset:]
        prefix = SeekableText(
            [*self.frames[:index], codec.compress(head)],
            [*self.units[:index], unit],
            [*self.chars[:index], self.chars[index] - len(tail.decode())],
        )
        suffix = SeekableText(
            [codec.compress(tail), *self.frames[index + 1 :]],
            self.units[index:],
            self.chars[index:],
        )
        return prefix, suffix


def compress_texts(
    docs: DataFrame, markers: Sequence[str] = (), frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Compress each row of `docs`, including duplicates, into the seekable storage format.

    A null or empty text has no frames, invalid UTF-8 is replaced with U+FFFD, and columns other than
    `doc_id` and `text` are ignored.

    Args:
        markers: Strings to search for up front, so later jobs can check for them without decompressing.
        frame_bytes: Approximate uncompressed frame size. A long unit may span frames, but a character never does.

    Returns:
        `doc_id`; `markers`, a map from each marker to whether the text contains it; `frames`; and the
        cumulative `units` and `chars`.
    """
    if frame_bytes < MAX_UTF8_CHAR_BYTES:
        raise ValueError(f"a frame must have room for {MAX_UTF8_CHAR_BYTES} bytes")
    texts = select_id_and_text(docs).withColumn("text", valid_text())
    marker_array = constant_array(markers, "string")
    flags = F.map_from_arrays(
        marker_array,
        F.transform(marker_array, lambda marker: F.contains("text", marker)),
    )
    return map_slices(
        texts.withColumn("markers", flags),
        partial(_compress_batch, frame_bytes=frame_bytes),
        STORED_SCHEMA,
    )


def decompress_texts(df: DataFrame) -> DataFrame:
    """Decompress each row's `frames` and return its `doc_id` and full `text`."""

    def decompress_batch(batch: pa.RecordBatch) -> Columns:
        decompress = Codec().decompress
        return batch["doc_id"], [
            b"".join(map(decompress, frames)) for frames in batch["frames"].to_pylist()
        ]

    return map_slices(
        df.select("doc_id", "frames"), decompress_batch, "doc_id bigint, text string"
    )


def _compress_batch(batch: pa.RecordBatch, frame_bytes: int) -> Columns:
    texts = utf8_bytes(batch["text"])
    frame_counts = -(-texts.sizes // frame_bytes)
    is_char_start = _is_character_start(texts.values)
    is_unit_start = _is_unit_start(texts.values)
    is_unit_start[texts.bounds[:-1][frame_counts > 0]] = True
    starts = np.repeat(texts.bounds[:-1], frame_counts) + frame_bytes * concat_ranges(
        0, frame_counts
    )
    for _ in range(MAX_UTF8_CHAR_BYTES - 1):
        starts -= ~is_char_start[starts]
    chunks = Ragged(texts.values, np.append(starts, len(texts.values)))
    frame_offsets = prefix_sums(frame_counts)

    def cumulative_counts(is_start: np.ndarray) -> pa.Array:
        totals = prefix_sums(chunks.sums(is_start.astype(np.int32)))
        return Ragged(
            totals[1:] - np.repeat(totals[frame_offsets[:-1]], frame_counts),
            frame_offsets,
        ).to_lists()

    compressed = pa.array(map(Codec().compress, chunks), pa.binary())
    frames = pa.ListArray.from_arrays(pa.array(frame_offsets, pa.int32()), compressed)
    return (
        batch["doc_id"],
        batch["markers"],
        frames,
        cumulative_counts(is_unit_start),
        cumulative_counts(is_char_start),
    )


def _is_character_start(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 != 0x80


def _is_unit_start(content: np.ndarray) -> np.ndarray:
    lowercased = content | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_start = _is_character_start(content)
    is_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    return is_start
