"""Vectorized text processing for Python workers, avoiding per-word and per-character loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row `i` is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given `sizes`."""
        return cls(values, prefix_sums(sizes))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `values`, which must be aligned with `self.values`."""
        sums = np.zeros(len(self), values.dtype)
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(values, self.bounds[:-1][is_nonempty])
        return sums

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array without copying the values."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self, null_mask: pa.Array | None = None) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values, mask=null_mask
        )


def from_lists(lists: pa.ListArray) -> Ragged:
    """Convert a numeric Arrow list array to `Ragged`. Null lists become empty rows and null elements -1."""
    values = lists.flatten().fill_null(-1).to_numpy()
    return Ragged.of_sizes(values, lists.value_lengths().fill_null(0).to_numpy())


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. Null texts become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `sizes` with a leading zero."""
    sums = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    bounds = prefix_sums(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each 64-bit value with SplitMix64. Different seeds give uncorrelated hashes."""
    hashes = values + np.uint64((seed + 1) * int(GOLDEN_RATIO_64) % 2**64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def build_byte_table(separators: bytes, fold_case: bool) -> bytes:
    """Build the byte translation table for `hash_words`.

    The table maps `separators` to spaces and, if `fold_case` is set, lowercases ASCII letters.
    """
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


def hash_words(texts: pa.Array, byte_table: bytes) -> Ragged:
    """Compute a 64-bit hash of every word in each text, using a `byte_table` from `build_byte_table`."""
    text_bytes = utf8_bytes(texts)
    num_bytes = len(text_bytes.values)
    normalized = np.frombuffer(
        text_bytes.values.tobytes().translate(byte_table) + b" " * 8, np.uint8
    )
    in_word = normalized[: num_bytes + 1] != SPACE
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[text_bytes.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts

    # Read each word in 8-byte blocks, salting each block's hash with the number of bytes left in the word.
    uint64_view = np.ndarray(num_bytes + 1, "<u8", normalized, strides=(1,))
    block_counts = (lengths + 7) >> 3
    offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(lengths, block_counts) - offsets
    blocks = (
        uint64_view[np.repeat(starts, block_counts) + offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = Ragged.of_sizes(blocks, block_counts).sums(
        mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return Ragged(hashes, np.searchsorted(starts, text_bytes.bounds))
