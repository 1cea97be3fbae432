"""Segmentation lattices over a SentencePiece vocabulary, with Viterbi and n-best decoding."""

from array import array
from bisect import insort
from collections.abc import Iterator
from itertools import count, pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tenderline.llm.arrays import Ragged, concat_ranges, utf8_bytes

SPACE_MARK = "▁"

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Detects normalisation: any normalisation rule or whitespace collapsing changes this text.
PROBE_TEXT = " A  ﬁ\tＡ é "

# Edges are enumerated in blocks of this many bytes, keeping only the top incoming edges per byte.
BLOCK_BYTES = 1 << 15

# Up to this byte offset, enough texts are active to justify one vectorised operation per byte.
LOCKSTEP_BYTES = 64


class Segmentation(NamedTuple):
    """A lattice path: its score gap to the best path, its piece ids, and each piece's end byte offset."""

    loss: float
    pieces: array
    ends: array


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert piece scores to log probabilities that can be summed along a path.

    Unigram scores are already log probabilities. BPE scores are integers that only encode merge order,
    so summing them would favour many early fragments over one whole word. Merges are learnt in
    descending order of frequency, so Zipf's law is used to convert their ranks to probabilities.
    """
    if (scores != np.rint(scores)).any():
        return scores
    weights = np.empty(len(scores))
    weights[np.argsort(-scores, kind="stable")] = 1 / np.arange(1, len(scores) + 1)
    # Round to single precision, as in a model file, so sums are exact and equal paths stay tied.
    return np.log(weights / weights.sum()).astype(np.float32)


class Vocabulary:
    """A byte-level trie of a model's pieces, with their log probabilities and surface forms.

    The model must be lossless (byte fallback enabled and no input normalisation), and none of its
    pieces may span a word boundary.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.scores = np.array([processor.get_score(piece) for piece in ids])
        byte_names = [f"<0x{byte:02X}>" for byte in range(256)]
        self.byte_pieces = np.array(processor.piece_to_id(byte_names), np.int32)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_to_bytes = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        self.prefix = (
            processor.normalize(PROBE_TEXT)
            .replace(SPACE_MARK, " ")
            .removesuffix(PROBE_TEXT)
        )
        if self.prefix not in ("", " ") or not all(
            map(processor.is_byte, self.byte_pieces.tolist())
        ):
            raise ValueError(
                "the model must have byte fallback and leave its input unnormalised"
            )
        if any(b" " in surface.lstrip(b" ") for surface in piece_to_bytes.values()):
            raise ValueError("the model has pieces that span words")

        regular_ids = list(piece_to_bytes)
        self.longest_piece = max(map(len, piece_to_bytes.values()))
        self.scores[regular_ids] = log_probabilities(self.scores[regular_ids])
        self.unknown_score = self.scores[regular_ids].min() - UNKNOWN_PENALTY
        surfaces = piece_to_bytes | {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces.tolist())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in ids], pa.large_binary()
        )

        # Trie transitions are keyed by (node, byte). A transition's 1-based index is its target node.
        transitions: dict[int, int] = {}
        piece_at_node = {}
        for piece, surface in piece_to_bytes.items():
            node = 0
            for byte in surface:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            piece_at_node[node] = piece
        self._steps = pd.Index(list(transitions))
        self._piece_at_node = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at_node[list(piece_at_node)] = list(piece_at_node.values())

    def occurrences(
        self, texts: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of all piece matches in `texts`, shortest first."""
        starts = np.arange(len(texts.values))
        text_ends = np.repeat(texts.bounds[1:], texts.sizes)
        nodes = np.zeros_like(starts)
        for length in count(1):
            nodes = (
                self._steps.get_indexer(nodes << 8 | texts.values[starts + length - 1])
                + 1
            )
            pieces = self._piece_at_node[nodes]
            matches = np.flatnonzero(pieces >= 0)
            yield starts[matches], starts[matches] + length, pieces[matches]
            active = np.flatnonzero((nodes > 0) & (starts + length < text_ends))
            if not len(active):
                return
            starts = starts[active]
            text_ends = text_ends[active]
            nodes = nodes[active]


class Lattice:
    """Segmentation lattices for a batch of non-empty texts, after the forward Viterbi pass.

    An edge is a piece ending at a given byte. Its loss is the score gap between the best path to that
    byte and the best path ending with that edge. A full path's score is therefore its text's entry in
    `best_scores` minus its edge losses. The `n_best` paths can only use the `n_best` lowest-loss edges
    into each byte (longer edges win ties), so only those are stored, at 14 bytes each.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, n_best: int = 2):
        self.texts = utf8_bytes(texts)
        self.n_best = n_best
        n_bytes = len(self.texts.values)
        width = min(n_best, vocabulary.longest_piece + 1)
        self.losses = np.full((n_bytes + 1, width), np.inf)
        self.lengths, self.pieces = (
            np.zeros((n_bytes + 1, width), dtype) for dtype in (np.uint16, np.int32)
        )

        # Index 0 is the start node shared by all texts.
        forward = np.concatenate([[0.0], np.full(n_bytes, -np.inf)])
        depths = concat_ranges(0, self.texts.sizes)
        for block_start in range(0, n_bytes, BLOCK_BYTES):
            starts, ends, pieces, scores = _find_block_edges(
                vocabulary, self.texts, block_start
            )
            sources = np.where(depths[starts] == 0, 0, starts)
            _relax_edges(forward, sources, ends, scores, depths[ends - 1])
            losses = forward[ends] - (forward[sources] + scores)
            order = np.lexsort((starts, losses, ends))
            ranks = concat_ranges(0, np.bincount(ends - block_start))
            top_edges = order[ranks < width]
            indices = ends[top_edges], ranks[ranks < width]
            self.losses[indices], self.pieces[indices] = (
                losses[top_edges],
                pieces[top_edges],
            )
            self.lengths[indices] = ends[top_edges] - starts[top_edges]
        self.best_scores = forward[self.texts.bounds[1:]]

    def best_paths(self) -> tuple[Ragged, np.ndarray]:
        """Return each text's best-path pieces and the loss of its second-best path (infinity if none).

        Ties are broken in favour of the path with the longest trailing pieces.
        """
        is_on_path = np.zeros(len(self.lengths), bool)
        is_on_path[self.texts.bounds] = True
        # Pointer doubling: each iteration backtracks twice as many pieces as the previous one.
        backpointers = np.arange(len(self.lengths)) - self.lengths[:, 0]
        while not is_on_path[reached := backpointers[is_on_path]].all():
            is_on_path[reached] = True
            backpointers = backpointers[backpointers]
        is_on_path[0] = False
        paths = Ragged(
            self.pieces[is_on_path, 0], np.cumsum(is_on_path)[self.texts.bounds]
        )
        return paths, np.minimum.reduceat(self.losses[is_on_path, 1], paths.bounds[:-1])

    def ranked_paths(self) -> Iterator[Iterator[Segmentation]]:
        """Return one iterator per text over its top `n_best` paths, best first."""
        return (
            self._search_backwards(*span)
            for span in pairwise(self.texts.bounds.tolist())
        )

    def _search_backwards(self, start: int, end: int) -> Iterator[Segmentation]:
        """Run A* search from the end of a text to its start.

        The heuristic for the remaining prefix is its forward Viterbi score, which is exact, so ranking by
        heuristic plus accumulated score equals ranking by accumulated loss. The best partial path therefore
        stays best as it follows zero-loss edges to the start, and the frontier only needs as many
        alternatives as there are paths left to yield. Ties go to the alternative closest to the start.
        """
        losses, lengths, pieces = (
            table.ravel().data for table in (self.losses, self.lengths, self.pieces)
        )
        width, counter = self.losses.shape[1], count()
        frontier = [(0.0, end, next(counter), array("q"), 0, [])]
        for n_remaining in reversed(range(self.n_best)):
            if not frontier:
                return
            loss, pos, _, parent, n_shared_edges, branch = frontier.pop(0)
            path, max_loss = parent[:n_shared_edges] + array("q", branch), (
                inf if n_remaining else -inf
            )
            while pos > start:
                best_edge = pos * width
                for edge in range(best_edge + 1, best_edge + width):
                    if losses[edge] == inf or loss + losses[edge] > max_loss:
                        break
                    entry = (
                        loss + losses[edge],
                        pos - lengths[edge],
                        next(counter),
                        path,
                        len(path),
                        [edge],
                    )
                    insort(frontier, entry)
                    if len(frontier) > n_remaining:
                        max_loss = frontier.pop()[0]
                path.append(best_edge)
                pos -= lengths[best_edge]
            ends = array("q", (edge // width - start for edge in reversed(path)))
            yield Segmentation(
                loss, array("i", (pieces[edge] for edge in reversed(path))), ends
            )


def _relax_edges(
    forward: np.ndarray,
    sources: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    depths: np.ndarray,
) -> None:
    """Relax edges in order of end position, updating the `forward` Viterbi scores in place."""
    steps = np.minimum(depths, LOCKSTEP_BYTES).astype(np.uint8)
    by_step = Ragged.of_sizes(
        steps.argsort(kind="stable"), np.bincount(steps, minlength=LOCKSTEP_BYTES + 1)
    )
    *shallow_batches, deep_edges = by_step
    for edges in filter(len, shallow_batches):
        np.maximum.at(forward, ends[edges], forward[sources[edges]] + scores[edges])
    deep_edges = deep_edges[ends[deep_edges].argsort(kind="stable")]
    best_scores = forward.data
    for source, end, score in zip(
        sources[deep_edges].data, ends[deep_edges].data, scores[deep_edges].data
    ):
        if best_scores[source] + score > best_scores[end]:
            best_scores[end] = best_scores[source] + score


def _find_block_edges(
    vocabulary: Vocabulary, texts: Ragged, first: int
) -> tuple[np.ndarray, ...]:
    """Return the `_edges` whose last byte falls in the block of `BLOCK_BYTES` starting at `first`."""
    margin = vocabulary.longest_piece + 4
    low = max(0, first - margin)
    high = first + BLOCK_BYTES + margin
    padded_block = Ragged(
        texts.values[low:high], np.unique(texts.bounds.clip(low, high)) - low
    )
    starts, ends, pieces, scores = _edges(vocabulary, padded_block)
    in_block = (ends + low > first) & (ends + low <= first + BLOCK_BYTES)
    return (
        starts[in_block] + low,
        ends[in_block] + low,
        pieces[in_block],
        scores[in_block],
    )


def _edges(vocabulary: Vocabulary, texts: Ragged) -> tuple[np.ndarray, ...]:
    """Return the starts, ends, ids and scores of all piece matches, plus byte fallbacks for unknown characters."""
    starts, ends, pieces = map(np.concatenate, zip(*vocabulary.occurrences(texts)))
    is_char_start = np.append(texts.values & 0xC0 != 0x80, True)
    is_char_start[texts.bounds] = True
    char_index = np.cumsum(is_char_start)
    is_char_aligned = is_char_start[ends]
    starts = starts[is_char_aligned]
    ends = ends[is_char_aligned]
    pieces = pieces[is_char_aligned]

    is_known = np.zeros(char_index[-1] + 1, bool)
    start_char = char_index[starts]
    is_known[start_char[char_index[ends] == start_char + 1]] = True
    fallback_starts = np.flatnonzero(~is_known[char_index[:-1]])
    return (
        np.concatenate([starts, fallback_starts]),
        np.concatenate([ends, fallback_starts + 1]),
        np.concatenate([pieces, vocabulary.byte_pieces[texts.values[fallback_starts]]]),
        np.concatenate(
            [
                vocabulary.scores[pieces],
                vocabulary.unknown_score * is_char_start[fallback_starts],
            ]
        ),
    )
