"""Exact per-language counts of the words in a corpus and of the n-grams that extend given phrases.

Texts are ASCII-lowercased, split into segments at punctuation and line breaks, and tokenized on spaces
and tabs. Phrases never cross a segment boundary. Each task pre-aggregates its counts before the
shuffle, so frequent phrases do not cause skew. Long texts are counted in chunks, so task memory does
not grow with the number of words in a text.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.llm.arrays import (
    SPACE,
    Ragged,
    build_byte_table,
    hash_words,
    mix64,
    concat_ranges,
    utf8_bytes,
)
from tenderline.llm.tasks import Columns, map_partitions, map_slices
from tenderline.sources.scratch import materialize

PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
IS_PHRASE_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
WORD_BYTE_TABLE = build_byte_table(b" \t" + PHRASE_DELIMITERS, fold_case=True)
WORD_BYTE_PATTERN = b"[^ \t%s]" % PHRASE_DELIMITERS

COUNTING_SLICE_BYTES = 4 << 20
BITS_PER_PHRASE = 16
MAX_FILTER_BITS = 1 << 28


class EncodedWords:
    """The words of a batch of texts, dictionary-encoded as indices into the batch's `vocabulary`."""

    def __init__(self, batch: pa.RecordBatch):
        texts = utf8_bytes(batch["text"])
        content = texts.values.tobytes()
        normalized = np.frombuffer(content.translate(WORD_BYTE_TABLE) + b" ", np.uint8)
        in_word = normalized != SPACE
        continues_word = in_word & np.roll(in_word, 1)
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts
        encoded = (
            Ragged.of_sizes(normalized[in_word], lengths)
            .to_binary()
            .dictionary_encode()
        )
        self.vocabulary = encoded.dictionary.cast(pa.string())
        self.numbers = encoded.indices.to_numpy()

        word_offsets = np.searchsorted(starts, texts.bounds)
        segment_ends = np.flatnonzero(
            np.frombuffer(content.translate(IS_PHRASE_DELIMITER), bool)
        )
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[word_offsets] = is_segment_start[
            np.searchsorted(starts, segment_ends)
        ] = True
        self._piece_of = np.cumsum(is_segment_start, dtype=np.int32)
        languages = batch["lang"].dictionary_encode()
        self._languages = languages.dictionary
        self._language_of = np.repeat(
            languages.indices.to_numpy(), np.diff(word_offsets)
        )

    def phrase_starts(self, size: int) -> np.ndarray:
        """Return the word indices at which a phrase of `size` words starts."""
        end_segment_ids = self._piece_of[size - 1 : len(self.numbers)]
        return np.flatnonzero(self._piece_of[: len(end_segment_ids)] == end_segment_ids)

    def hashes(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash each of the phrases at `starts`."""
        return sum(
            self._hashes[starts + offset] * weight
            for offset, weight in enumerate(_position_multipliers(size))
        )

    def tally(self, starts: np.ndarray, size: int) -> Columns:
        """Return the language, text and count of each distinct phrase at `starts`."""
        word_ids = {
            f"word_{offset}": self.numbers[starts + offset] for offset in range(size)
        }
        occurrences = pa.table({"lang": self._language_of[starts], **word_ids})
        counts = occurrences.group_by(["lang", *word_ids], use_threads=False).aggregate(
            [([], "count_all")]
        )
        words = [self.vocabulary.take(counts[name].to_numpy()) for name in word_ids]
        languages = self._languages.take(counts["lang"].to_numpy())
        return (
            languages,
            pc.binary_join_element_wise(*words, " "),
            counts["count_all"].to_numpy(),
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary, WORD_BYTE_TABLE).values[self.numbers]


@dataclass(frozen=True)
class PhraseFilter:
    """A single-hash Bloom filter over phrases, capped at 32 MB.

    It has no false negatives. A false positive only causes a phrase to be counted unnecessarily.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> "PhraseFilter":
        """Build a filter from the `phrase` column."""
        num_bits = min(
            MAX_FILTER_BITS, 1 << (BITS_PER_PHRASE * phrases.count() + 64).bit_length()
        )

        def locate_bits(batch: pa.RecordBatch) -> Columns:
            words = hash_words(batch["phrase"], WORD_BYTE_TABLE)
            hashes = words.sums(
                words.values
                * _position_multipliers(words.sizes.max())[
                    concat_ranges(0, words.sizes)
                ]
            )
            return _cells_and_masks(hashes, num_bits)

        masks = map_slices(
            phrases.select("phrase"), locate_bits, "cell bigint, mask bigint"
        )
        merged_masks = masks.groupBy("cell").agg(F.bit_or("mask")).toArrow()
        cells = np.zeros(num_bits // 64, np.int64)
        cells[merged_masks[0].to_numpy()] = merged_masks[1].to_numpy()
        return cls(cells)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each phrase hash might be in the filter."""
        cells, masks = _cells_and_masks(hashes, 64 * len(self.cells))
        return self.cells[cells] & masks != 0


def count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Count each word, as `phrase`, per `lang`. Words below `min_count` are grouped under a null `phrase`."""
    counts = _count_phrases(texts, lambda words: [(words.phrase_starts(1), 1)], 1)
    frequent_word = F.when(F.col("count") >= min_count, F.col("phrase")).alias("phrase")
    return materialize(
        counts.groupBy("lang", frequent_word).agg(F.sum("count").alias("count")),
        "words",
    )


def count_pairs(
    texts: DataFrame, frequent_words: PhraseFilter, min_count: int
) -> DataFrame:
    """Count the bigrams that reach `min_count`. Only pairs of frequent words can qualify."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(frequent_words)

    def select_candidates(words: EncodedWords) -> Iterator[tuple[np.ndarray, int]]:
        is_frequent = broadcast_filter.value.has(
            words.hashes(words.phrase_starts(1), 1)
        )
        starts = words.phrase_starts(2)
        yield starts[is_frequent[starts] & is_frequent[starts + 1]], 2

    pairs = materialize(
        _count_phrases(texts, select_candidates, 2).where(F.col("count") >= min_count),
        "pairs",
    )
    broadcast_filter.destroy()
    return pairs


def count_extensions(
    texts: DataFrame,
    seed_phrases: PhraseFilter,
    sizes: Collection[int],
    frequent_pairs: PhraseFilter,
    min_count: int,
) -> DataFrame:
    """Count the phrases that extend a seed phrase by one word at either end and reach `min_count`.

    `sizes` lists the lengths of `seed_phrases` in words. The result may include other phrases. Their
    counts are also exact, because whether an occurrence is counted depends only on its words.
    """
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(
        (seed_phrases, frequent_pairs)
    )

    def select_candidates(words: EncodedWords) -> Iterator[tuple[np.ndarray, int]]:
        seed_filter, pair_filter = broadcast_filters.value
        pair_starts = words.phrase_starts(2)
        is_frequent_pair = np.zeros(len(words.numbers), bool)
        is_frequent_pair[pair_starts] = pair_filter.has(words.hashes(pair_starts, 2))
        for size in sizes:
            starts = words.phrase_starts(size + 1)
            for offset in range(size):
                starts = starts[is_frequent_pair[starts + offset]]
            prefix_match, suffix_match = (
                seed_filter.has(words.hashes(starts + shift, size)) for shift in (0, 1)
            )
            yield starts[prefix_match | suffix_match], size + 1

    counts = _count_phrases(texts, select_candidates, max(sizes) + 1)
    extensions = materialize(counts.where(F.col("count") >= min_count), "extensions")
    broadcast_filters.destroy()
    return extensions


def iter_signed_chunks(
    batch: pa.RecordBatch, max_words: int, size: int
) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Yield (chunk, sign) pairs whose signed counts of phrases up to `max_words` long sum to those of `batch`.

    The last text is split at word boundaries about every `size` bytes. Each chunk overlaps the next by enough
    words to complete its phrases. The overlap is also yielded with sign -1 to avoid double counting.
    """
    text = memoryview(batch["text"][-1].as_buffer())
    if len(text) <= size:
        yield batch, 1
        return
    if len(batch) > 1:
        yield batch[:-1], 1
    overlap_re = re.compile(
        rb"%s*+((?:[ \t]++%s++){0,%d})"
        % (WORD_BYTE_PATTERN, WORD_BYTE_PATTERN, max_words - 1)
    )
    start = 0
    while start < len(text):
        overlap_start, end = overlap_re.match(text, start + size).span(1)
        for offset, sign in ((start, 1), (overlap_start, -1)):
            yield pa.record_batch(
                {"lang": batch["lang"][-1:], "text": [str(text[offset:end], "utf-8")]}
            ), sign
        start = overlap_start


def _count_phrases(
    texts: DataFrame,
    select_candidates: Callable[[EncodedWords], Iterable[tuple[np.ndarray, int]]],
    max_words: int,
) -> DataFrame:
    slice_bytes = COUNTING_SLICE_BYTES

    def count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk, sign in (
            item
            for batch in slices
            for item in iter_signed_chunks(batch, max_words, slice_bytes)
        ):
            words = EncodedWords(chunk)
            chunk_counts = (
                words.tally(starts, size)
                for starts, size in select_candidates(words)
                if len(starts)
            )
            yield from (
                (languages, phrases, sign * counts)
                for languages, phrases, counts in chunk_counts
            )

    partial_counts = map_partitions(
        texts, count_partition, "lang string, phrase string, count bigint", slice_bytes
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _position_multipliers(size: int) -> np.ndarray:
    """Return the word hash multiplier for each position in a phrase."""
    return mix64(np.arange(size, dtype=np.uint64)) | 1


def _cells_and_masks(
    hashes: np.ndarray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    bit_indices = (hashes >> (65 - num_bits.bit_length())).view(np.int64)
    return bit_indices >> 6, 1 << (bit_indices & 63)
