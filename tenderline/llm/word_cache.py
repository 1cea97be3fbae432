"""Cache tokenization results per distinct word, since most words in a text are recent repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderline.llm.arrays import SPACE, Ragged, utf8_bytes

CACHE_BYTES = 24 << 20

# Tokenizers do one batched cache lookup per slice, so larger slices are more efficient.
TOKENIZER_SLICE_BYTES = 3 << 20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible character. No token spans such a boundary.

    Returns the words with their leading spaces, and each text's offsets into the word array.
    """
    encoded = utf8_bytes(texts)
    byte_values = encoded.values
    space_indices = np.flatnonzero(byte_values == SPACE)
    prev_byte, second_prev_byte = (
        byte_values.take(space_indices - lag, mode="clip") for lag in (1, 2)
    )
    may_follow_whitespace = (prev_byte <= SPACE) | (prev_byte > 127) & np.isin(
        second_prev_byte, WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[space_indices[~may_follow_whitespace]] = is_boundary[encoded.bounds] = (
        True
    )
    word_offsets = np.flatnonzero(is_boundary)
    return Ragged(byte_values, word_offsets).to_binary(), np.searchsorted(
        word_offsets, encoded.bounds
    )


class WordCache:
    """Memoizes the result of `compute` for each word, up to a fixed memory limit.

    Entries are never evicted, because the words cached first tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_binary())
        self._results = compute(self._words)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the result for each of `words`, computing only the cache misses."""
        encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(encoded.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(cache_indices[encoded.indices.to_numpy()])
