"""Extract closed syncmers (Edgar, 2021) from batches of texts and match them by position.

A k-mer, here k code points, is an anchor if its minimum-hash s-mer is its first or its last. Selection
is context-independent, so a passage has the same anchors in every text that contains it. At least one
of any k - s consecutive k-mers is an anchor, so adjacent anchors always overlap.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tenderline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    prefix_sums,
    utf8_bytes,
)

HEADER_DTYPE = np.dtype(
    [("k", "u1"), ("s", "u1"), ("n_chars", "<u4"), ("digest", "S8")]
)
ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])

# Prefix of a compressed fingerprint. It is not in the base64 alphabet.
COMPRESSED_MARKER = "~"

# Chunk size: the number of code points or anchors processed at a time.
STRETCH = 1 << 18

# The two multipliers of the MurmurHash3 32-bit finalizer.
MIX_MULTIPLIERS_32 = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


@dataclass(frozen=True)
class SyncmerConfig:
    """The anchor length `k` and the length `s` of the substrings used to select anchors.

    Texts with a common substring of 2k - s - 1 code points share an anchor. About 2 in k - s + 1
    positions are anchors, but within a run of one repeated character every position is.
    """

    k: int = 32
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k < 256:
            raise ValueError("syncmers need 0 < s < k < 256")

    def anchors(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the start offsets and hashes of each text's anchors."""
        code_points = np.frombuffer(
            utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        bounds = prefix_sums(pc.utf8_length(texts).fill_null(0).to_numpy())
        counts = np.zeros(len(texts), np.int64)
        starts = []
        hashes = []
        for chunk in _iter_slices(len(code_points)):
            positions, chunk_hashes = self._closed(
                code_points[chunk.start : chunk.stop + self.k - 1]
            )
            positions += chunk.start
            rows = Ragged(positions, np.searchsorted(positions, bounds)).owners
            in_bounds = positions + self.k <= bounds[rows + 1]
            counts += np.bincount(rows[in_bounds], minlength=len(texts))
            starts.append((positions - bounds[rows])[in_bounds].astype(np.int32))
            hashes.append(chunk_hashes[in_bounds])
        return Ragged.of_sizes(np.concatenate(starts), counts), np.concatenate(hashes)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Return a base64 fingerprint per text: a `HEADER_DTYPE` record followed by `ANCHOR_DTYPE` records.

        Anchor offsets are delta-encoded. Anchors that take more bytes than their text has code points
        are repetitive, so those fingerprints are compressed.
        """
        encoded = texts.fill_null("").dictionary_encode()
        _, chunk_starts = np.unique(
            utf8_bytes(encoded.dictionary).bounds[:-1] // STRETCH, return_index=True
        )
        chunks = (
            encoded.dictionary[start:end]
            for start, end in pairwise([*chunk_starts, len(encoded.dictionary)])
        )
        serialized = [
            fingerprint for chunk in chunks for fingerprint in self._written(chunk)
        ]
        return pa.array(serialized, pa.string()).take(encoded.indices)

    def _closed(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the closed syncmers fully contained in `code_points`."""
        last_offset = self.k - self.s
        smer_hashes = window_hashes(np.pad(code_points, (0, self.k)), self.s)
        minima = _window_minima(smer_hashes, last_offset + 1)
        starts = np.flatnonzero(
            (minima == smer_hashes[: len(minima)])
            | (minima == smer_hashes[last_offset:])
        )
        starts = starts[starts + self.k <= len(code_points)]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, last_offset, self.s), last_offset):
            hashes = hashes * GOLDEN_RATIO_64 + smer_hashes[starts + offset]
        return starts, (mix64(hashes) >> 32).astype(np.uint32)

    def _written(self, texts: pa.Array) -> Iterator[bytes]:
        starts, hashes = self.anchors(texts)
        anchors = np.empty(len(hashes), ANCHOR_DTYPE)
        first_indices = starts.bounds[:-1][starts.sizes > 0]
        anchors["hash"], anchors["gap"][1:] = hashes, np.diff(starts.values)
        anchors["gap"][first_indices] = starts.values[first_indices]

        headers = np.empty(len(starts), HEADER_DTYPE)
        headers["k"], headers["s"], headers["n_chars"] = (
            self.k,
            self.s,
            pc.utf8_length(texts),
        )
        headers["digest"] = [sha256(content).digest() for content in utf8_bytes(texts)]
        compress_mask = starts.sizes * ANCHOR_DTYPE.itemsize > headers["n_chars"]
        for header, text_anchors, should_compress in zip(
            headers, Ragged(anchors, starts.bounds), compress_mask
        ):
            packed = header.tobytes() + text_anchors.tobytes()
            if should_compress:
                yield COMPRESSED_MARKER.encode() + b64encode(zstandard.compress(packed))
            else:
                yield b64encode(packed)


class Anchors:
    """A decoded batch of fingerprints: their `headers` and each anchor's row index, start offset and key."""

    def __init__(self, fingerprints: pa.Array):
        self.headers, anchors = _unpack_fingerprints(fingerprints)
        # A key has the hash in its low 32 bits and the row in its high 32, so keys and rows share a buffer.
        halves = np.empty((len(anchors.values), 2), "<u4")
        halves[:, 0] = anchors.values["hash"]
        halves[:, 1] = np.repeat(
            np.arange(len(anchors), dtype=np.uint32), anchors.sizes
        )
        self.keys = halves.view("<i8").ravel()
        self.rows = halves[:, 1]
        cumulative_gaps = np.cumsum(
            np.pad(anchors.values["gap"], (1, 0)), dtype=np.int32
        )
        self.starts = cumulative_gaps[1:]
        self.starts -= np.repeat(cumulative_gaps[anchors.bounds[:-1]], anchors.sizes)

    def covered(self, is_selected: np.ndarray) -> np.ndarray:
        """Count the code points of each text that are covered by the selected anchors."""
        rows = self.rows[is_selected]
        starts = self.starts[is_selected]
        widths = self.headers["k"]
        lengths = widths[rows]
        np.minimum(
            np.diff(starts),
            lengths[:-1],
            out=lengths[:-1],
            where=rows[1:] == rows[:-1],
            casting="unsafe",
        )
        return sum(
            np.bincount(rows[chunk], lengths[chunk], len(widths))
            for chunk in _iter_slices(len(rows))
        )


def compare_batch(
    fingerprints: pa.Array, other_fingerprints: pa.Array
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the similarity score and the shared passages for each pair of fingerprints."""
    left = Anchors(fingerprints)
    right = Anchors(other_fingerprints)
    if (left.headers[["k", "s"]] != right.headers[["k", "s"]]).any():
        raise ValueError("fingerprints made with different syncmers cannot be compared")
    left_matched, right_indices = _match_keys(left.keys, right.keys)
    right_matched = np.zeros(len(right.keys), bool)
    right_matched[right_indices] = True
    covered = left.covered(left_matched) + right.covered(right_matched)
    lengths = left.headers["n_chars"].astype(np.int64) + right.headers["n_chars"]
    similarity = np.where(
        left.headers == right.headers, 1.0, covered / np.maximum(lengths, 1)
    )
    return similarity, _chain_matches(left, left_matched, right.starts[right_indices])


def window_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of each sliding window of `width` code points."""
    hashes = np.ones(len(code_points) - width + 1, np.uint32)
    for offset in range(width):
        hashes *= MIX_MULTIPLIERS_32[0]
        hashes += code_points[offset : offset + len(hashes)]
    for multiplier in MIX_MULTIPLIERS_32:
        hashes ^= hashes >> 16
        hashes *= multiplier
    return hashes


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _iter_slices(length: int) -> Iterator[slice]:
    """Yield consecutive slices covering `length` items, or one empty slice if `length` is 0."""
    return (
        slice(start, min(start + STRETCH, length))
        for start in range(0, max(length, 1), STRETCH)
    )


def _unpack_fingerprints(fingerprints: pa.Array) -> tuple[np.ndarray, Ragged]:
    """Decode each fingerprint into its `HEADER_DTYPE` record and `ANCHOR_DTYPE` records."""

    def decode(fingerprint: str) -> memoryview:
        packed = b64decode(fingerprint.removeprefix(COMPRESSED_MARKER))
        return memoryview(
            zstandard.decompress(packed)
            if fingerprint.startswith(COMPRESSED_MARKER)
            else packed
        )

    payloads = list(map(decode, fingerprints.to_numpy(zero_copy_only=False)))
    headers = np.frombuffer(
        b"".join(payload[: HEADER_DTYPE.itemsize] for payload in payloads), HEADER_DTYPE
    )
    anchors = np.frombuffer(
        b"".join(payload[HEADER_DTYPE.itemsize :] for payload in payloads), ANCHOR_DTYPE
    )
    counts = [
        (len(payload) - HEADER_DTYPE.itemsize) // ANCHOR_DTYPE.itemsize
        for payload in payloads
    ]
    return headers, Ragged.of_sizes(anchors, counts)


def _match_keys(
    keys: np.ndarray, other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the matched `keys` and the index of each match in `other_keys`.

    The n-th occurrence of a key matches its n-th occurrence on the other side, so duplicates never fan out.
    """
    order = keys.argsort(kind="stable")
    other_order = other_keys.argsort(kind="stable")
    match_indices = np.full(len(keys), -1, np.int32)
    for chunk in _iter_slices(len(keys)):
        sorted_keys = keys[order[chunk]]
        occurrence = np.arange(chunk.start, chunk.stop) - np.searchsorted(
            keys, sorted_keys, sorter=order
        )
        positions = (
            np.searchsorted(other_keys, sorted_keys, sorter=other_order) + occurrence
        )
        candidates = np.flatnonzero(positions < len(other_keys))
        matched = candidates[
            other_keys[other_order[positions[candidates]]] == sorted_keys[candidates]
        ]
        match_indices[order[chunk][matched]] = other_order[positions[matched]]
    return match_indices >= 0, match_indices[match_indices >= 0]


def _chain_matches(
    anchors: Anchors, is_matched: np.ndarray, other_starts: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent matches with the same relative offset into passages."""
    rows = anchors.rows[is_matched]
    starts = anchors.starts[is_matched]
    ends = starts + anchors.headers["k"][rows]
    shifts = other_starts - starts
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (
        (rows[1:] != rows[:-1]) | (shifts[1:] != shifts[:-1]) | (starts[1:] > ends[:-1])
    )
    first_idx = np.flatnonzero(is_boundary[:-1])
    last_idx = np.flatnonzero(is_boundary[1:])
    columns = np.array(
        [
            starts[first_idx],
            other_starts[first_idx],
            ends[last_idx] - starts[first_idx],
        ],
        np.int64,
    )
    passages = pa.StructArray.from_arrays(
        list(columns), ["start", "other_start", "length"]
    )
    bounds = np.searchsorted(rows[first_idx], np.arange(len(anchors.headers) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), passages)
