"""Find passages within a few word edits of known items, by hashing their CGK embeddings.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence: each step
emits the current word, and a random bit derived from that word and the step decides whether to
advance. Two walks that diverge at an edit soon resynchronize, so a small edit distance maps to a
small Hamming distance. Sampling a few positions of the output is then a locality-sensitive hash (LSH).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderline.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    build_byte_table,
    hash_words,
    mix64,
    concat_ranges,
    prefix_sums,
)

WORD_BYTE_TABLE = build_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=False
)

# These scripts are written without spaces, so each character is tokenized as a word.
UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"

# Lowercase letters that do not survive a round trip through uppercase.
CASE_FOLDS = {"ß": "ss", "ı": "i", "ς": "σ"}

# Each item is indexed with the widest window that fits in it. Items over MAX_TILE_LENGTH are split into tiles.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50)
MAX_TILE_LENGTH = 64

SAMPLED_POSITIONS = 4
TABLES_PER_WALK = 4
WALKS_PER_ROUND = 4
MAX_WALKS = 512
RECALL_TRIALS = 1_000

# Maximum number of elements per array operation, which bounds memory usage during a search.
MAX_CHUNK_CELLS = 1 << 20


@dataclass(frozen=True)
class MatchTolerance:
    """Edit distance threshold and target recall for fuzzy matching.

    Attributes:
        max_edit_percent: Maximum word insertions, deletions or substitutions per 100 words of the item.
        target_recall: Target recall for passages at the maximum edit distance. Closer passages have
            higher recall, and exact matches are always found.
    """

    max_edit_percent: int = 20
    target_recall: float = 0.99
    seed: int = 0

    def max_edits(self, n_words: int) -> int:
        """Return the maximum edit distance for an item of `n_words` words."""
        return n_words * self.max_edit_percent // 100


def encode_symbols(texts: pa.Array) -> Ragged:
    """Hash each word, ignoring case, punctuation and Unicode form. Zero is reserved for padding."""
    folded = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    for letter, replacement in CASE_FOLDS.items():
        folded = pc.replace_substring(folded, letter, replacement)
    spaced = pc.replace_substring_regex(
        folded, f"({UNSPACED_LETTER})|{NON_ASCII_SEPARATOR}", r" \1 "
    )
    words = hash_words(spaced, WORD_BYTE_TABLE)
    return Ragged(words.values | 1, words.bounds)


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the CGK embeddings of `windows`, indexed by step, walk and window.

    `multipliers` holds a random odd number for each step and walk. Every window must end in a zero,
    which a walk never advances past.
    """
    n_windows, width = windows.shape
    positions = np.tile(np.arange(n_windows) * width, (multipliers.shape[1], 1))
    embeddings = np.empty((*multipliers.shape, n_windows), np.uint64)
    for step, multiplier in enumerate(multipliers):
        embeddings[step] = windows.take(positions)
        positions += (embeddings[step] * multiplier[:, None] >> 63).view(np.int64)
    return embeddings


def substring_edit_distances(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum edit distance between the item and any substring of the region."""
    columns = np.arange(regions.shape[1] + 1, dtype=np.int32)
    distances = np.zeros((len(regions), len(columns)), np.int32)
    for words in items.T:
        costs = distances + 1
        np.minimum(
            costs[:, 1:],
            distances[:, :-1] + (regions != words[:, None]),
            out=costs[:, 1:],
        )
        distances = np.minimum.accumulate(costs - columns, axis=1) + columns
    return distances.min(axis=1)


class BigramFilter:
    """A single-hash Bloom filter of word bigrams. It may give false positives, but no false negatives."""

    def __init__(self, bigrams: np.ndarray):
        self._bits = max(16, (32 * len(bigrams)).bit_length())
        is_set = np.zeros(1 << self._bits, bool)
        is_set[self._places(bigrams)] = True
        self._packed = np.packbits(is_set, bitorder="little")

    def has(self, bigrams: np.ndarray) -> np.ndarray:
        """Return 1 for each of `bigrams` that is in the filter, otherwise 0."""
        positions = self._places(bigrams)
        return self._packed[positions >> 3] >> (positions & 7).astype(np.uint8) & 1

    def _places(self, bigrams: np.ndarray) -> np.ndarray:
        return (bigrams >> (64 - self._bits)).view(np.int64)


class ItemIndex:
    """An LSH index over a bounded set of items. Items with no words never match."""

    def __init__(self, texts: pa.Array, tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.items = encode_symbols(texts)
        bigrams = _hash_bigrams(self.items.values)
        self._of_any_item = BigramFilter(bigrams)
        self._of_own_item = BigramFilter(bigrams + _salt(self.items.owners[:-1]))

        tiles_by_width = defaultdict(list)
        for item, words in enumerate(self.items):
            if len(words):
                tiles = np.array_split(words, ceil(len(words) / MAX_TILE_LENGTH))
                # By the pigeonhole principle, at least one tile has no more than the average number of edits.
                edits_per_tile = tolerance.max_edits(len(words)) // len(tiles)
                for tile in tiles:
                    width = max(width for width in WINDOW_WIDTHS if width <= len(tile))
                    tiles_by_width[width].append(Tile(item, tile, edits_per_tile))
        rng = np.random.default_rng(tolerance.seed)
        self.tables = [
            self._tuned(width, tiles, rng)
            for width, tiles in sorted(tiles_by_width.items())
        ]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index in `texts`, item index and exact edit distance of each match.

        The same (row, item) pair may appear more than once.
        """
        words = encode_symbols(texts)
        matches = [np.empty((3, 0), np.int64)]
        bigram_cumsum = self._count_known_pairs(words)
        for tables in self.tables:
            for starts, items in tables.candidates(words, bigram_cumsum):
                matches.extend(self._verified(words, starts, items))
        return tuple(np.concatenate(matches, axis=1))

    def _tuned(
        self, width: int, tiles: list["Tile"], rng: np.random.Generator
    ) -> "WindowTables":
        """Build LSH tables, adding walks until maximally edited copies of the tiles reach the target recall."""
        tile_indices = rng.integers(len(tiles), size=RECALL_TRIALS)
        edited_tiles = [tiles[index].edited(rng) for index in tile_indices]
        words = Ragged.of_sizes(
            np.concatenate(edited_tiles), [len(tile) for tile in edited_tiles]
        )
        bigram_cumsum = self._count_known_pairs(words)
        tables = WindowTables(width, tiles)
        while not tables.walks or tables.recall < self.tolerance.target_recall:
            if tables.walks >= MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks do not reach the recall of {self.tolerance}"
                )
            tables.add_walks(max(WALKS_PER_ROUND, tables.walks // 2), rng)
            tables.measure_recall(words, bigram_cumsum, tile_indices)
        tables.fill()
        return tables

    def _count_known_pairs(self, words: Ragged) -> np.ndarray:
        """Return the running count of bigrams before each word that occur in any item, including false positives."""
        is_known = self._of_any_item.has(_hash_bigrams(words.values))
        return prefix_sums(np.pad(is_known, (0, MAX_TILE_LENGTH))).astype(np.int32)

    def _verified(
        self, words: Ragged, starts: np.ndarray, items: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidates by aligning each item with the surrounding text. Nearby ones share an alignment."""
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        lengths = self.items.sizes[items]
        anchors = starts - (starts - words.bounds[rows]) % lengths
        candidates = np.unique(np.stack([lengths, rows, items, anchors]), axis=1)
        for length in np.unique(lengths):
            max_edits = self.tolerance.max_edits(length)
            width = 3 * length + 2 * max_edits
            for _, rows, items, anchors in _iter_chunks(
                candidates[:, candidates[0] == length], width
            ):
                regions = _cut(words, rows, anchors - length - max_edits, width)
                passes_filter = (
                    self._most_own_pairs(regions, items, length + max_edits)
                    >= length - 1 - 2 * max_edits
                )
                if passes_filter.any():
                    rows = rows[passes_filter]
                    items = items[passes_filter]
                    item_words = _cut(
                        self.items, items, self.items.bounds[items], length
                    )
                    distances = substring_edit_distances(
                        item_words, regions[passes_filter]
                    )
                    yield np.stack([rows, items, distances])[:, distances <= max_edits]

    def _most_own_pairs(
        self, regions: np.ndarray, items: np.ndarray, span: int
    ) -> np.ndarray:
        """Return each region's maximum count of its item's bigrams in any `span` words. Far cheaper than aligning."""
        is_in_item = self._of_own_item.has(
            _hash_bigrams(regions) + _salt(items)[:, None]
        )
        running_counts = np.pad(is_in_item, ((0, 0), (1, 0))).cumsum(axis=1)
        return (running_counts[:, span:] - running_counts[:, :-span]).max(axis=1)


@dataclass(frozen=True)
class Tile:
    """An item, or a chunk of a long item, with the number of edits a search must tolerate."""

    item: int
    words: np.ndarray
    edits: int

    def edited(self, rng: np.random.Generator) -> np.ndarray:
        """Return the words with `edits` random edits applied, padded with random words on both sides."""
        random_words = iter((rng.integers(2**63, size=3 * self.edits) | 1).tolist())
        words = self.words.tolist()
        for position in sorted(
            rng.choice(len(words), self.edits, replace=False), reverse=True
        ):
            random_word = next(random_words)
            words[position : position + 1] = (
                [],
                [random_word],
                [random_word, words[position]],
            )[rng.integers(3)]
        padding = list(random_words)
        return np.array([*padding[::2], *words, *padding[1::2]], np.uint64)


class WindowTables:
    """LSH tables for a single window width, indexing the first and last window of each tile."""

    def __init__(self, width: int, tiles: list[Tile]):
        self.width = width
        self.recall = 0.0
        # An edit changes at most two bigrams, so a window with fewer known bigrams than this cannot match.
        self._min_known_pairs = width - 1 - 2 * max(tile.edits for tile in tiles)
        edge_windows = np.array(
            [
                window
                for tile in tiles
                for window in (tile.words[:width], tile.words[-width:])
            ]
        )
        self._windows = np.pad(edge_windows, ((0, 0), (0, 1)))
        self._window_items = np.repeat([tile.item for tile in tiles], 2).astype(
            np.int32
        )
        self._coins = np.empty((2 * width, 0), np.uint64)
        self._samples = np.empty((SAMPLED_POSITIONS, TABLES_PER_WALK, 0), np.int64)
        self._keys = np.empty(0, np.uint64)
        self._items = np.empty(0, np.int32)

    @property
    def walks(self) -> int:
        """The number of independent embeddings."""
        return self._coins.shape[1]

    def add_walks(self, n_walks: int, rng: np.random.Generator) -> None:
        """Add `n_walks` independent embeddings, each with its own hash tables."""
        n_steps = len(self._coins)
        multipliers = rng.integers(2**64, size=(n_steps, n_walks), dtype=np.uint64) | 1
        # Draw half of the samples from the first `width` steps, before any walk can reach the padding.
        limits = np.resize([self.width, n_steps], SAMPLED_POSITIONS)[:, None, None]
        samples = rng.integers(
            limits, size=(SAMPLED_POSITIONS, TABLES_PER_WALK, n_walks)
        )
        self._coins = np.concatenate([self._coins, multipliers], axis=1)
        self._samples = np.concatenate([self._samples, samples], axis=2)

    def measure_recall(
        self, edited_tiles: Ragged, bigram_cumsum: np.ndarray, tile_indices: np.ndarray
    ) -> None:
        """Set `recall` to the fraction of `edited_tiles` that share a bucket with their source in `tile_indices`."""
        is_found = np.zeros(len(edited_tiles), bool)
        for _, rows, keys in self._hashed_windows(edited_tiles, bigram_cumsum):
            for edge in (0, 1):
                is_found[
                    rows[
                        (
                            keys
                            == self._hash(self._windows[2 * tile_indices[rows] + edge])
                        ).any(axis=0)
                    ]
                ] = True
        self.recall = is_found.mean()

    def fill(self) -> None:
        """Insert the tiles into their hash buckets. Call after all walks have been added."""
        index_chunks = _iter_chunks(np.arange(len(self._windows)), self._coins.size)
        keys = np.concatenate(
            [self._hash(self._windows[chunk]) for chunk in index_chunks], axis=1
        ).ravel()
        order = keys.argsort()
        self._keys, self._items = (
            keys[order],
            self._window_items[order % len(self._windows)],
        )

    def candidates(
        self, words: Ragged, bigram_cumsum: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and item indices for the windows of `words` that share a bucket with an item."""
        for starts, _, keys in self._hashed_windows(words, bigram_cumsum):
            yield from self._looked_up(keys.T.ravel(), np.repeat(starts, len(keys)))

    def _hashed_windows(
        self, words: Ragged, bigram_cumsum: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start offsets, rows and hash keys of windows with enough known bigrams to match."""
        n_words = len(words.values)
        n_bigrams = self.width - 1
        known_per_window = (
            bigram_cumsum[n_bigrams : n_bigrams + n_words] - bigram_cumsum[:n_words]
        )
        starts = np.flatnonzero(known_per_window >= self._min_known_pairs)
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        last_positions = np.minimum(starts + n_bigrams, words.bounds[rows + 1] - 1)
        has_enough_in_row = (
            bigram_cumsum[last_positions] - bigram_cumsum[starts]
            >= self._min_known_pairs
        )
        for starts, rows in _iter_chunks(
            np.stack([starts, rows])[:, has_enough_in_row], self._coins.size
        ):
            yield starts, rows, self._hash(
                np.pad(_cut(words, rows, starts, self.width), ((0, 0), (0, 1)))
            )

    def _looked_up(
        self, keys: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offsets = np.searchsorted(self._keys, keys)
        hits = np.flatnonzero(self._keys.take(offsets, mode="clip") == keys)
        sizes = np.searchsorted(self._keys, keys[hits], "right") - offsets[hits]
        # Items generated from one template can skew a bucket, so expand buckets in chunks to bound memory.
        buckets = np.stack([starts[hits], offsets[hits], sizes])
        for starts, offsets, sizes in _iter_chunks(buckets, sizes.max(initial=1)):
            packed_pairs = np.unique(
                np.repeat(starts, sizes) << 32
                | self._items[concat_ranges(offsets, sizes)]
            )
            yield packed_pairs >> 32, packed_pairs & 0xFFFFFFFF

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        """Return the hash key of each window in each table, indexed by table and window."""
        embeddings = embed(windows, self._coins)
        keys = mix64(np.arange(TABLES_PER_WALK * self.walks, dtype=np.uint64)).reshape(
            TABLES_PER_WALK, -1, 1
        )
        for steps in self._samples:
            keys = keys * GOLDEN_RATIO_64 + embeddings[steps, np.arange(self.walks)]
        return keys.reshape(-1, len(windows))


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[..., :-1] * GOLDEN_RATIO_64 + words[..., 1:]


def _salt(items: np.ndarray) -> np.ndarray:
    return mix64(items.astype(np.uint64))


def _cut(words: Ragged, rows: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Extract `width` words from each of `starts`, zero-filling positions outside the corresponding row."""
    positions = starts[:, None] + np.arange(width)
    in_bounds = (positions >= words.bounds[rows, None]) & (
        positions < words.bounds[rows + 1, None]
    )
    return words.values.take(positions, mode="clip") * in_bounds


def _iter_chunks(values: np.ndarray, cells_per_value: int) -> Iterator[np.ndarray]:
    chunk_size = max(1, MAX_CHUNK_CELLS // cells_per_value)
    return (
        values[..., start : start + chunk_size]
        for start in range(0, values.shape[-1], chunk_size)
    )
