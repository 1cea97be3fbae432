"""Vectorized word shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import numpy as np
import pyarrow as pa

from tenderline.llm.arrays import (
    GOLDEN_RATIO_64,
    WHITESPACE,
    Ragged,
    build_byte_table,
    hash_words,
    mix64,
    concat_ranges,
    prefix_sums,
)

WORD_BYTE_TABLE = build_byte_table(WHITESPACE, fold_case=True)
EMPTY_SENTINEL = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
    words = hash_words(texts, WORD_BYTE_TABLE)
    padding = shingle_words - 1
    text_starts = words.bounds[:-1] + padding * np.arange(len(words))
    padded_words = np.zeros(len(words.values) + padding * (len(words) + 1), np.uint64)
    padded_words[concat_ranges(text_starts, words.sizes)] = words.values
    hashes = np.zeros(len(padded_words) - padding, np.uint64)
    for offset in range(shingle_words):
        hashes = hashes * GOLDEN_RATIO_64 + padded_words[offset : offset + len(hashes)]

    counts = np.maximum(words.sizes - padding, words.sizes > 0)
    shingles = Ragged.of_sizes(
        mix64(hashes[concat_ranges(text_starts, counts)]), counts
    )
    for row in shingles:
        row.sort()
    is_distinct = np.ones(len(shingles.values) + 1, bool)
    is_distinct[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_distinct[shingles.bounds] = True
    return Ragged(
        shingles.values[is_distinct[:-1]], prefix_sums(is_distinct)[shingles.bounds]
    )


def compute_set_digests(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest for each set. Equal sets have equal digests."""
    halves = np.column_stack([sets.sums(sets.values), sets.sums(mix64(sets.values))])
    return Ragged.of_sizes(halves.ravel(), np.full(len(sets), 2)).to_binary()


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Return a signature of `size` values for each set.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.

    Each element generates its own permutation of the positions. Its candidate value for the position
    at rank j is j plus a random fraction, and each position keeps the minimum. One element therefore
    rarely determines two positions, which gives lower variance than independent hashes. All elements
    are processed one rank at a time, and a set stops early once all its positions are filled, since
    later ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets), size), EMPTY_SENTINEL)
    elements, set_indices = sets.values, sets.owners
    is_active = sets.sizes > 0
    permutations = rows = None
    for rank in range(size):
        hashes = mix64(elements, seed=rank + 1)
        swap_indices = rank + ((hashes >> 32) * (size - rank) >> 32).view(np.int64)
        positions = swap_indices if rank == 0 else permutations[rows, swap_indices]
        np.minimum.at(
            signatures.ravel(),
            set_indices * size + positions,
            hashes & 0xFFFFFFFF | rank << 32,
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == EMPTY_SENTINEL
        if not is_active.any():
            break
        active_mask = is_active[set_indices]
        elements = elements[active_mask]
        set_indices = set_indices[active_mask]
        swap_indices = swap_indices[active_mask]
        if rank == 0:
            # Large sets are already complete, so allocate Fisher-Yates shuffle state only for the rest.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), (len(elements), 1)
            )
            rows = np.arange(len(elements))
        else:
            rows = rows[active_mask]
        permutations[rows, swap_indices] = permutations[rows, rank]
    return signatures


def compute_band_keys(sets: Ragged, bands: int, band_size: int) -> Ragged:
    """Return one LSH bucket key for each band of each set's signature."""
    banded = compute_signatures(sets, bands * band_size).reshape(
        len(sets), bands, band_size
    )
    keys = mix64(np.arange(bands, dtype=np.uint64))
    for position in range(band_size):
        keys = mix64(keys + banded[:, :, position])
    return Ragged.of_sizes(keys.view(np.int64).ravel(), np.full(len(sets), bands))
