import re
import unicodedata
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderline.llm.cgk import (
    ItemIndex,
    MatchTolerance,
    embed,
    substring_edit_distances,
)
from tenderline.llm.decontamination import drop_contaminated, find_leaks, flag_documents
from tenderline.llm.queries import benchmark_contamination, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records


def make_benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def reference_edit_distance(item, text):
    """Return the minimum edit distance from `item` to any contiguous slice of `text`, both given as sequences."""
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def edited(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        word = generate_text(rng, 1)
        words[position : position + 1] = rng.choice(
            [[], [word], [word, words[position]]]
        )
    return " ".join(words)


def test_embedding_preserves_order_and_maps_few_edits_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    words, unrelated_words = rng.integers(2**64, size=(2, 60), dtype=np.uint64) | 1
    windows = np.array(
        [[*words, 0], [*words[:20], *words[21:], 0, 0], [*unrelated_words, 0]],
        np.uint64,
    )
    walks = embed(windows, rng.integers(2**64, size=(120, 200), dtype=np.uint64) | 1)
    visited = list(dict.fromkeys(walks[:, 0, 0]))
    assert visited == list(windows[0, : len(visited)])
    assert (
        (walks[..., 0] != walks[..., 1]).mean()
        < 0.25
        < 0.9
        < (walks[..., 0] != walks[..., 2]).mean()
    )


def test_edit_distances_match_reference():
    items, regions = np.random.default_rng(1).integers(1, 4, size=(2, 100, 14))
    expected = [
        reference_edit_distance(item[:8], region)
        for item, region in zip(items, regions)
    ]
    assert substring_edit_distances(items[:, :8], regions).tolist() == expected


@pytest.mark.parametrize("length", [3, 7, 14, 24, 39, 64, 150])
def test_recall_at_max_edit_distance(length):
    rng = Random(length)
    items = [generate_text(rng, length) for _ in range(300)]
    texts = [
        edited(rng, item, length // 5).join(
            f" {generate_text(rng, rng.choice([0, 30]))} " for _ in range(2)
        )
        for item in items
    ]
    rows, item_ids, edits = ItemIndex(pa.array(items), MatchTolerance()).search(
        pa.array(texts)
    )
    assert len(set(rows[rows == item_ids])) >= 0.98 * len(items)
    for row, item_id in list(zip(rows, item_ids))[:20]:
        min_edits = edits[(rows == row) & (item_ids == item_id)].min()
        assert min_edits == reference_edit_distance(
            items[item_id].split(), texts[row].split()
        )


def test_finds_all_items_sharing_a_template():
    template = generate_text(Random(4), 30)
    items = [f"{template} number {i}" for i in range(2000)]
    _, item_ids, edits = ItemIndex(pa.array(items), MatchTolerance()).search(
        pa.array([items[7]])
    )
    assert dict(zip(item_ids, edits)) == dict.fromkeys(range(2000), 1) | {7: 0}


def test_higher_target_recall_requires_more_walks():
    items = pa.array([generate_text(Random(seed), 40) for seed in range(50)])
    low, high = (
        ItemIndex(items, MatchTolerance(target_recall=target)).tables[0]
        for target in (0.5, 0.999)
    )
    assert low.walks < high.walks
    assert high.recall >= 0.999


@pytest.mark.parametrize("block_bytes", [300, 10**6])
def test_finds_injected_items_and_ignores_near_misses(spark, block_bytes):
    rng = Random(2)
    items = [generate_text(rng, 30) for _ in range(3)]
    words = items[2].split()
    texts = [
        f"{generate_text(rng, 50_000)} {items[0]}",
        re.sub("[a-z]", lambda match: match[0].upper(), items[1]).replace(" ", ",\n"),
        f"{items[0]} {' '.join([*words[:9], 'changed', *words[10:20], *words[21:]])}",
        " ".join(words[:15]),
        " ".join(words[15:]),
        " ".join("other" if i % 4 == 0 else word for i, word in enumerate(words)),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).coalesce(1)
    leaks = find_leaks(
        docs,
        make_benchmark(spark, [*items, items[0], None, "", "?!"]),
        block_bytes=block_bytes,
    )
    assert sorted(leaks.collect()) == [
        (0, 0, 0, 30),
        (1, 1, 0, 30),
        (2, 0, 0, 30),
        (2, 2, 2, 30),
    ]
    flags = collect_by_doc_id(flag_documents(docs, leaks))
    assert [
        doc_id for doc_id in range(len(texts)) if flags[doc_id]["contaminated"]
    ] == [0, 1, 2]
    best_match = {"item_id": 0, "edits": 0, "item_words": 30}
    assert (
        flags[2]
        == {"doc_id": 2, "contaminated": True, "n_items": 2, "n_short_items": 0}
        | best_match
    )


def test_leaks_match_brute_force_alignment(spark):
    rng = Random(5)
    items = [generate_text(rng, n_words) for n_words in range(8, 44, 3)]
    quotes = [
        edited(rng, item, n_edits)
        for item in items
        for n_edits in range(len(item.split()) // 2)
    ]
    texts = [
        f"{generate_text(rng, 15)} {quote} {generate_text(rng, 15)}" for quote in quotes
    ]
    alignments = [
        (
            doc_id,
            item_id,
            reference_edit_distance(item.split(), text.split()),
            len(item.split()),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    leaks = find_leaks(
        documents(spark, texts),
        make_benchmark(spark, items),
        MatchTolerance(target_recall=0.999),
    )
    assert sorted(leaks.collect()) == [
        pair for pair in alignments if 5 * pair[2] <= pair[3]
    ]


def test_short_items_are_reported_but_do_not_mark_documents_contaminated(spark):
    item = generate_text(Random(6), 20)
    docs = documents(
        spark, ["This is true of most texts.", f"true {item.replace(' ', ' odd ', 1)}"]
    )
    leaks = find_leaks(docs, make_benchmark(spark, ["True", item]))
    flags = sorted(flag_documents(docs, leaks).collect())
    assert flags == [(0, False, 0, 1, 0, 0, 1), (1, True, 1, 1, 1, 1, 20)]
    assert list(collect_by_doc_id(drop_contaminated(docs, leaks))) == [0]


@pytest.mark.parametrize(
    "item, quoted",
    [
        ("Wie groß ist Österreich?", "Frage: WIE GROSS IST ÖSTERREICH"),
        ("ποιος είναι αυτός", "ΠΟΙΟΣ ΕΊΝΑΙ ΑΥΤΌΣ;"),
        (
            "où est l'été final",
            unicodedata.normalize("NFD", "«Où\u00a0est l’été—ﬁnal»"),
        ),
        ("中国的首都是哪里", "请问中国的首都是哪里呢"),
    ],
)
def test_search_handles_case_unicode_variants_and_unspaced_scripts(item, quoted):
    texts = pa.array([None, item[: len(item) // 2], quoted])
    assert set(zip(*ItemIndex(pa.array([item]), MatchTolerance()).search(texts))) == {
        (2, 0, 0)
    }


def test_invalid_utf8_bytes_act_as_word_separators(spark):
    # The text is corrupted on purpose.
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat('what is', string(X'FF'), 'the answer') AS text"
    )
    assert find_leaks(
        docs, make_benchmark(spark, ["What is the answer?"])
    ).collect() == [(1, 0, 0, 4)]


def test_filter_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    item = generate_text(Random(3), 20)
    texts = [item, item, "clean", "clean", item]
    docs = with_conflicting_columns(documents(spark, texts, doc_id=[1, 1, 2, 2, None]))
    clean_df = drop_contaminated(docs, find_leaks(docs, make_benchmark(spark, [item])))
    assert collect_records(clean_df) == collect_records(docs.where("doc_id = 2"))


def test_empty_tables(spark):
    assert (
        find_leaks(documents(spark, []), make_benchmark(spark, ["an item"])).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, [None, ""]), make_benchmark(spark, ["an item"])
        ).collect()
        == []
    )


def test_flags_sample_documents_containing_a_benchmark_item(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    items = [
        text
        for (text,) in read_table(spark, sample_dir, "benchmark")
        .select("text")
        .collect()
    ]
    docs = collect_records(read_table(spark, sample_dir, "documents"))
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged = collect_by_doc_id(
        benchmark_contamination(spark, sample_dir).where("contaminated")
    )
    assert exact_match_ids and exact_match_ids <= set(flagged)
    assert len(flagged) <= 1.2 * len(exact_match_ids)
