import tracemalloc
from collections import defaultdict
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tenderline.llm import lattice
from tenderline.llm.lattice import Lattice, Vocabulary, log_probabilities
from tenderline.llm.queries import PIECE_MODEL_FILE, vocabulary_path
from tenderline.llm.sentence_pieces import (
    PieceModel,
    decode,
    encode,
    explode_segmentations,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    make_single_word_texts,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_records

N_BEST = 6
TIED_TEXTS = ["the the the the the the the", "=" * 70]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *TIED_TEXTS,
    "a",
    " ",
    *(generate_text(Random(n_words), n_words) for n_words in range(1, 40)),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_proto=model.content)


@pytest.fixture(scope="module")
def zipf_scores(processor) -> dict[int, float]:
    ids_by_merge_order = sorted(
        range(259, 32000), key=lambda piece_id: -processor.get_score(piece_id)
    )
    normalizer = sum(1 / rank for rank in range(1, len(ids_by_merge_order) + 1))
    return {
        piece_id: float(np.float32(-log(rank * normalizer)))
        for rank, piece_id in enumerate(ids_by_merge_order, 1)
    }


@pytest.fixture(scope="module")
def ranked(spark, model):
    segmentations_by_text = defaultdict(list)
    encoded_df = encode(
        with_conflicting_columns(documents(spark, TEXTS)).repartition(2), model, N_BEST
    )
    for row in collect_records(explode_segmentations(encoded_df).orderBy("rank")):
        segmentations_by_text[TEXTS[row["doc_id"]]].append(row)
    return segmentations_by_text


def test_scores_match_n_best_viterbi_reference(ranked, processor, zipf_scores):
    scores = {
        processor.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zipf_scores.items()
    }
    unknown_score = min(scores.values()) - 10
    for text in filter(None, TEXTS):
        prefixed_text, best_scores = f" {text}", [[0.0]]
        for end in range(1, len(prefixed_text) + 1):
            starts = [
                start
                for start in range(max(0, end - 16), end)
                if prefixed_text[start:end] in scores
            ]
            edges = [(start, scores[prefixed_text[start:end]]) for start in starts]
            edges += [(end - 1, unknown_score)] * (prefixed_text[end - 1] not in scores)
            path_scores = [
                prefix_score + score
                for start, score in edges
                for prefix_score in best_scores[start]
            ]
            best_scores.append(sorted(path_scores, reverse=True)[:N_BEST])
        assert [row["score"] for row in ranked[text]] == best_scores[-1]


def test_paths_are_distinct_correctly_scored_and_decodable_by_sentencepiece(
    ranked, processor, zipf_scores
):
    for text in filter(None, TEXTS):
        assert len({tuple(row["ids"]) for row in ranked[text]}) == len(ranked[text])
        for row in ranked[text]:
            assert processor.decode(row["ids"]) == text
            if not any(map(processor.is_byte, row["ids"])):
                assert sum(map(zipf_scores.get, row["ids"])) == row["score"]


def test_common_word_tokenization_matches_sentencepiece(spark, model, processor):
    text = "The international committee published its decision about the contract yesterday."
    assert encode(documents(spark, [text]), model).first()["ids"] == processor.encode(
        text
    )


def test_unigram_log_probabilities_are_unchanged():
    assert log_probabilities(np.array([-3.25, -2.0, -7.5])).tolist() == [
        -3.25,
        -2.0,
        -7.5,
    ]


def test_null_and_empty_texts(ranked):
    assert [(row["ids"], row["score"]) for row in ranked[None] + ranked[""]] == [
        (None, 0),
        ([], 0),
    ]


@pytest.mark.parametrize("n_best", [1, 3])
def test_round_trip_of_long_edge_case_and_duplicate_texts(spark, model, n_best):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(Random(0), 100_000),
        "漢字" * 5000,
    ]
    encoded_df = encode(documents(spark, texts), model, n_best)
    assert encoded_df.where("round_trip").count() == len(texts)
    assert [
        row["text"]
        for _, row in sorted(collect_by_doc_id(decode(encoded_df, model)).items())
    ] == texts


def test_long_single_word_texts_are_encoded_without_truncation(spark, model):
    texts = make_single_word_texts(300_000)
    segmentations_df = explode_segmentations(
        encode(documents(spark, texts).repartition(5), model, n_best=3)
    )
    decoded = decode(segmentations_df, model).collect()
    assert set(decoded) == set(enumerate(texts))
    # No piece spans two newlines or two of these Chinese characters, so those texts have one segmentation each.
    assert [decoded.count(row) for row in enumerate(texts)] == [3, 1, 3, 3, 1]


def test_lattice_search_peak_memory_is_bounded_for_single_word_text(model, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_BYTES", 512)
    vocabulary = Vocabulary(model.content)
    texts = pa.array(["=" * 50_000])
    tracemalloc.start()
    (paths,) = map(list, Lattice(vocabulary, texts, 4).ranked_paths())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(paths) == 4 and peak_bytes < 150 * 50_000


def test_paths_are_independent_of_block_size(model, monkeypatch):
    vocabulary = Vocabulary(model.content)
    texts = pa.array([text[:300] for text in TEXTS if text])
    expected = [
        list(paths) for paths in Lattice(vocabulary, texts, N_BEST).ranked_paths()
    ]
    monkeypatch.setattr(lattice, "BLOCK_BYTES", 7)
    assert [
        list(paths) for paths in Lattice(vocabulary, texts, N_BEST).ranked_paths()
    ] == expected


def test_tied_alternatives_are_ordered_by_position(spark, model):
    alternatives = encode(documents(spark, ["the " * 40]), model).first()[
        "alternatives"
    ]
    assert len({alternative["score"] for alternative in alternatives}) == 1
    assert [
        [change["start"] for change in alternative["changes"]]
        for alternative in alternatives
    ] == [[0], [1], [2]]


def test_decode_matches_sentencepiece_and_skips_invalid_ids(spark, model, processor):
    ids_with_bos_eos = processor.encode("Hello,  wörld\n🙂", add_bos=True, add_eos=True)
    valid_sequences = [
        ids_with_bos_eos,
        [*processor.encode("a"), processor.unk_id(), processor.piece_to_id("<0xFF>")],
    ]
    df = make_dataframe(
        spark,
        doc_id=range(3),
        ids=[*valid_sequences, [None, -5, *processor.encode("kept"), 10**6]],
    )
    assert [text for _, text in sorted(decode(df, model).collect())] == [
        *processor.decode(valid_sequences),
        "kept",
    ]


def test_empty_table(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []
