"""N-best SentencePiece encoding and decoding of whole documents.

A segmentation's score is the sum of its pieces' log probabilities. A unigram model stores these, and its
best segmentation is its standard encoding. For a BPE model they are derived from the merge order. The best
segmentation is then about as short as greedy BPE, and matches it for most words but not all.

No piece spans two words, so a document's lattice is a chain of per-word lattices. The forward pass runs
once per distinct word. The n best paths can differ from the best only in the n - 1 words with the
smallest margin between their top two segmentations, so the backward search is limited to those words.
"""

from array import array
from bisect import bisect_right
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import named
from tenderline.llm.arrays import Ragged, from_lists, utf8_bytes
from tenderline.llm.frames import select_id_and_text
from tenderline.llm.lattice import Lattice, Segmentation, Vocabulary
from tenderline.llm.tasks import Columns, map_slices
from tenderline.llm.word_cache import (
    TOKENIZER_SLICE_BYTES,
    WordCache,
    split_before_spaces,
)

WORDS_PER_LATTICE = 8192

CHANGES_TYPE = "array<struct<start: int, length: int, ids: array<int>>>"
ENCODED_SCHEMA = f"""doc_id bigint, ids array<int>, score double,
    alternatives array<struct<score: double, changes: {CHANGES_TYPE}>>, round_trip boolean"""


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model that is serialized with each task, so executors do not need the model file."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load the model at `path`. Raises `ValueError` if it cannot round-trip every text."""
        model = cls(Path(path).read_bytes())
        _load_model(model)
        return model


def encode(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Return one row per row of `docs`, with its `n_best` highest-scoring segmentations.

    Out-of-vocabulary characters use byte fallback. So does a literal U+2581, which would otherwise decode
    as a space. An empty text has no ids, and a null text has null ids; both score 0. Texts and words are
    never truncated, and memory use is linear in the longest one. Duplicate rows are encoded identically,
    empty input produces empty output, and only `doc_id` and `text` are read.

    Ties for best are broken in favour of the longest trailing pieces. The remaining segmentations are
    ordered by where their last divergence from a higher-ranked one starts, earliest first.

    Returns:
        `doc_id`; the `ids` and `score` of the best segmentation; the next best as `alternatives`, fewer
        if the text has no more; and `round_trip`, whether `ids` decoded to exactly the text. An
        alternative is stored as `changes`, each replacing `length` of the best ids at offset `start`.
        Use `explode_segmentations` to expand them into full id sequences.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode_batch = partial(_encode_batch, model=model, n_best=n_best)
    return map_slices(
        select_id_and_text(docs), encode_batch, ENCODED_SCHEMA, TOKENIZER_SLICE_BYTES
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode the output of `encode` into one row per `doc_id` and 1-based `rank`, with `score` and `ids`."""

    def apply_change(ids: Column, change: Column) -> Column:
        suffix = F.slice(ids, change["start"] + change["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, change["start"]), change["ids"], suffix)

    best = F.struct(named(score=F.col("score"), changes=F.array().cast(CHANGES_TYPE)))
    ranked = encoded.select(
        "doc_id", "ids", F.posexplode(F.array_prepend("alternatives", best))
    )
    ids = F.aggregate(F.reverse("col.changes"), F.col("ids"), apply_change)
    return ranked.select(
        "doc_id", *named(rank=F.col("pos") + 1, score=F.col("col.score"), ids=ids)
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` and return its `doc_id` and `text`. A null array decodes to a null text.

    Control pieces, null elements and out-of-vocabulary ids are skipped. Byte pieces that form invalid
    UTF-8 decode to U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        raw_texts = _decode_ids(_load_model(model)[0], batch["ids"]).to_pylist()
        return batch["doc_id"], [
            text and text.decode(errors="replace") for text in raw_texts
        ]

    typed_df = df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_slices(typed_df, decode_batch, "doc_id bigint, text string")


@lru_cache(maxsize=2)
def _load_model(model: PieceModel) -> tuple[Vocabulary, WordCache]:
    vocabulary = Vocabulary(model.content)

    def segment(words: pa.Array) -> pa.StructArray:
        lattice = Lattice(vocabulary, words)
        pieces, margins = lattice.best_paths()
        columns = [pieces.to_lists(), lattice.best_scores, margins]
        return pa.StructArray.from_arrays(columns, ["ids", "score", "margin"])

    def segment_in_batches(words: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(words)), WORDS_PER_LATTICE)
        return pa.concat_arrays(
            [segment(words.slice(start, WORDS_PER_LATTICE)) for start in starts]
        )

    return vocabulary, WordCache(segment_in_batches)


def _encode_batch(batch: pa.RecordBatch, model: PieceModel, n_best: int) -> Columns:
    vocabulary, cache = _load_model(model)
    texts = batch["text"].cast(pa.large_binary())
    prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
    words, bounds = split_before_spaces(
        pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
    )
    best = cache.get(words)
    word_ids = from_lists(best.field("ids"))
    margins = Ragged(best.field("margin").to_numpy(), bounds)
    ids = Ragged(word_ids.values, word_ids.bounds[bounds]).to_lists(texts.is_null())
    scores = margins.sums(best.field("score").to_numpy())

    candidates = _select_lowest_margin_words(margins, n_best - 1)
    flat_offsets = (
        word_ids.bounds[candidates.values] - word_ids.bounds[bounds[candidates.owners]]
    )
    token_offsets = Ragged(flat_offsets, candidates.bounds)
    alternatives = _find_alternatives(
        vocabulary, words.take(candidates.values), token_offsets, scores, n_best
    )
    round_trip = pc.equal(_decode_ids(vocabulary, ids), texts).fill_null(True)
    return batch["doc_id"], ids, scores, alternatives, round_trip


def _select_lowest_margin_words(margins: Ragged, max_words: int) -> Ragged:
    """Return the sorted indices of up to `max_words` words per document with the lowest score margins."""
    selected = []
    for offset, row in zip(margins.bounds.tolist(), margins):
        indices = np.sort(row.argsort(kind="stable")[:max_words])
        selected.append(offset + indices[row[indices] < np.inf])
    return Ragged.of_sizes(
        np.concatenate(selected), [len(indices) for indices in selected]
    )


def _find_alternatives(
    vocabulary: Vocabulary,
    words: pa.Array,
    token_offsets: Ragged,
    scores: np.ndarray,
    n_best: int,
) -> list[list[tuple]]:
    """Search each document's concatenated low-margin `words`. `token_offsets` locates each word in its ids."""
    word_bytes = utf8_bytes(words)
    doc_indices = np.flatnonzero(token_offsets.sizes)
    concatenated = Ragged(
        word_bytes.values, word_bytes.bounds[np.unique(token_offsets.bounds)]
    )
    alternatives = [[] for _ in scores]
    lattice = Lattice(vocabulary, concatenated.to_binary(), n_best)
    for doc_index, paths in zip(doc_indices.tolist(), lattice.ranked_paths()):
        span = slice(*token_offsets.bounds[doc_index : doc_index + 2])
        word_bounds = (
            word_bytes.bounds[span.start : span.stop + 1]
            - word_bytes.bounds[span.start]
        ).tolist()
        best = _split_path_by_word(next(paths), word_bounds)
        for path in paths:
            aligned = zip(
                token_offsets.values[span].tolist(),
                best,
                _split_path_by_word(path, word_bounds),
            )
            changes = [
                (start, len(old), new) for start, old, new in aligned if new != old
            ]
            alternatives[doc_index].append((scores[doc_index] - path.loss, changes))
    return alternatives


def _split_path_by_word(path: Segmentation, word_bounds: list[int]) -> list[array]:
    piece_bounds = (bisect_right(path.ends, bound) for bound in word_bounds)
    return [path.pieces[start:end] for start, end in pairwise(piece_bounds)]


def _decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode each list of `ids` to bytes."""
    pieces = from_lists(ids)
    is_out_of_vocab = (pieces.values < 0) | (pieces.values >= len(vocabulary.surfaces))
    piece_bytes = utf8_bytes(
        vocabulary.surfaces.take(pa.array(pieces.values, mask=is_out_of_vocab))
    )
    texts = Ragged(piece_bytes.values, piece_bytes.bounds[pieces.bounds]).to_binary()
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), "")
    return pc.if_else(
        ids.is_null(),
        None,
        pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts),
    )
