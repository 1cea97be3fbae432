import tracemalloc
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderline.llm import neighbours
from tenderline.llm.fingerprints import compare_fingerprints, fingerprint_texts
from tenderline.llm.syncmers import SyncmerConfig, compare_batch, window_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records

TEXTS = [
    *EDGE_CASE_TEXTS,
    "ab" * 60,
    "漢字🙂" * 30,
    *(generate_text(Random(n_words), n_words) for n_words in range(1, 80, 3)),
]


def reference_anchors(text: str | None, syncmers: SyncmerConfig) -> list[int]:
    def is_closed_syncmer(kmer: str) -> bool:
        smer_hashes = window_hashes(
            np.array(list(map(ord, kmer)), np.uint32), syncmers.s
        ).tolist()
        return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])

    starts = range(len(text or "") - syncmers.k + 1)
    return [
        start for start in starts if is_closed_syncmer(text[start : start + syncmers.k])
    ]


def reference_similarity(text: str, other: str, syncmers: SyncmerConfig) -> float:
    positions = defaultdict(lambda: ([], []))
    for side, side_text in enumerate((text, other)):
        for start in reference_anchors(side_text, syncmers):
            positions[side_text[start : start + syncmers.k]][side].append(start)
    pairs = [pair for left, right in positions.values() for pair in zip(left, right)]
    covered = {
        (side, pair[side] + offset)
        for pair in pairs
        for side in (0, 1)
        for offset in range(syncmers.k)
    }
    return 1.0 if text == other else len(covered) / (len(text) + len(other))


def compare_texts(
    texts: list[str], others: list[str], syncmers: SyncmerConfig = SyncmerConfig()
):
    similarities, passages = compare_batch(
        *(syncmers.fingerprints(pa.array(side)) for side in (texts, others))
    )
    return similarities.tolist(), passages.to_pylist()


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(2, 1), SyncmerConfig(13, 4)]
)
def test_anchors_match_per_kmer_reference_and_have_bounded_gaps(syncmers):
    starts, hashes = syncmers.anchors(pa.array(TEXTS))
    assert [text_starts.tolist() for text_starts in starts] == [
        reference_anchors(text, syncmers) for text in TEXTS
    ]
    kmers = [
        text[start : start + syncmers.k]
        for text, text_starts in zip(TEXTS, starts)
        for start in text_starts
    ]
    assert len(set(zip(kmers, hashes))) == len(set(kmers)) == len(set(hashes))
    assert (
        max(b - a for text_starts in starts for a, b in pairwise([-1, *text_starts]))
        <= syncmers.k - syncmers.s
    )


@pytest.mark.parametrize("syncmers", [SyncmerConfig(), SyncmerConfig(9, 3)])
def test_similarity_matches_reference_and_passages_occur_in_both_texts(syncmers):
    rng = Random(0)
    texts = [text or "" for text in TEXTS] * 3
    splits = [rng.randint(0, len(text)) for text in texts]
    others = [
        text[split:] + rng.choice(texts)[:200] + text[: split // 2]
        for text, split in zip(texts, splits)
    ]
    similarities, passages = compare_texts(texts, others, syncmers)
    assert similarities == [
        reference_similarity(text, other, syncmers)
        for text, other in zip(texts, others)
    ]
    assert similarities == compare_texts(others, texts, syncmers)[0]
    assert any(passages)
    for text, other, shared in zip(texts, others, passages):
        for start, other_start, length in (passage.values() for passage in shared):
            assert len(text[start : start + length]) == length
            assert (
                text[start : start + length]
                == other[other_start : other_start + length]
            )


def test_finds_passage_of_guaranteed_length_at_any_offset():
    rng, syncmers = Random(1), SyncmerConfig()
    quotes = [
        generate_text(rng, 40)[: 2 * syncmers.k - syncmers.s - 1] for _ in range(300)
    ]
    offsets = [rng.randrange(100) for _ in quotes]
    _, passages = compare_texts(
        quotes,
        ["#" * offset + quote + "%" * 9 for quote, offset in zip(quotes, offsets)],
    )
    actual = [
        {passage["other_start"] - passage["start"] for passage in shared}
        for shared in passages
    ]
    assert actual == [{offset} for offset in offsets]


def test_similarity_is_proportional_to_overlap():
    text = generate_text(Random(2), 3000)[:10_000]
    other = generate_text(Random(3), 3000)[:10_000]
    revisions = [
        text[: 100 * overlap_pct] + other[100 * overlap_pct :]
        for overlap_pct in (0, 25, 50, 75, 100)
    ]
    assert compare_texts([text] * 5, revisions)[0] == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1], abs=0.01
    )


@pytest.mark.parametrize("stretch", [7, 32, 33, 500])
def test_results_are_independent_of_chunk_size(monkeypatch, stretch):
    def fingerprint_and_compare():
        others = [text and text[len(text) // 3 :] + text[:50] for text in TEXTS]
        return SyncmerConfig().fingerprints(pa.array(TEXTS)).to_pylist(), compare_texts(
            TEXTS, others
        )

    expected = fingerprint_and_compare()
    monkeypatch.setattr("tenderline.llm.syncmers.STRETCH", stretch)
    assert fingerprint_and_compare() == expected


@pytest.mark.parametrize("unit", ["=", "ab", "漢字🙂"])
def test_long_repetitive_text_has_compact_fingerprint_and_bounded_memory_use(unit):
    text = unit * (3_000_000 // len(unit))
    tracemalloc.start()
    similarities, _ = compare_texts([text], [text[:2_400_000]])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert similarities == pytest.approx([8 / 9], abs=0.001) and peak_bytes < 55 * len(
        text
    )
    assert (
        len(SyncmerConfig().fingerprints(pa.array([text]))[0].as_py()) < len(text) / 100
    )


def test_rejects_fingerprints_with_mismatched_syncmer_configs():
    with pytest.raises(ValueError, match="different syncmers"):
        compare_batch(
            *(
                syncmers.fingerprints(pa.array(["text"]))
                for syncmers in (SyncmerConfig(), SyncmerConfig(9, 3))
            )
        )


def test_stored_fingerprint_comparison_matches_text_comparison(spark):
    long_text = generate_text(Random(4), 200_000)
    texts = [*TEXTS * 2, long_text, "=" * 10**6]
    revisions = [
        *TEXTS,
        *reversed(TEXTS),
        long_text[::-1][:1000] + long_text,
        "=" * 500_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, revised=revisions)
    ).repartition(3)
    fingerprints_df = fingerprint_texts(docs, ["revised"], keep=["doc_id", "kept"])
    rows = collect_records(fingerprints_df.orderBy("doc_id"))
    assert [(row["n_chars"], row["kept"]) for row in rows] == [
        (len(text or ""), "kept") for text in texts
    ]
    assert len({row["fingerprint"] for row in rows}) == len(
        {text or "" for text in texts}
    )
    assert {row["revised_likeness"] for row in rows[: len(TEXTS)]} == {1}
    assert [row["revised_likeness"] for row in rows[-2:]] == pytest.approx(
        [1, 2 / 3], abs=0.001
    )

    actual = collect_by_doc_id(
        compare_fingerprints(fingerprints_df, "fingerprint", "revised_fingerprint")
    )
    expected = [(row["revised_likeness"], row["revised_passages"]) for row in rows]
    assert [
        (row["likeness"], row["passages"]) for _, row in sorted(actual.items())
    ] == expected


def test_null_fingerprint_is_treated_as_empty_text(spark):
    fingerprints_df = fingerprint_texts(documents(spark, [None, "word"])).selectExpr(
        "*", "string(NULL) AS absent"
    )
    assert sorted(
        compare_fingerprints(fingerprints_df, "fingerprint", "absent").collect()
    ) == [(0, 1, []), (1, 0, [])]


@pytest.mark.parametrize("most_blocks", [1, 7, 10_000])
def test_pairs_each_text_with_the_next_across_blocks(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(neighbours, "MAX_BLOCKS", most_blocks)
    ids = [*Random(5).choices(range(-90, 90), k=200), 2**63 - 1, -(2**63)]
    rows = sorted((doc_id, f"text {i}") for i, doc_id in enumerate(ids))
    docs = documents(
        spark, [*(f"text {i}" for i in range(len(ids))), "loose"], doc_id=[*ids, None]
    )
    actual = (
        neighbours.with_next_text(with_conflicting_columns(docs))
        .orderBy("doc_id", "text")
        .collect()
    )
    expected = [(*row, next_text) for row, (_, next_text) in pairwise([*rows, rows[0]])]
    assert actual == [(None, "loose", None), *expected]


def test_empty_table_and_single_document(spark):
    assert (
        fingerprint_texts(
            neighbours.with_next_text(documents(spark, [])), ["next_text"]
        ).collect()
        == []
    )
    assert neighbours.with_next_text(documents(spark, ["alone"])).collect() == [
        (0, "alone", "alone")
    ]
