from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tenderline.llm import near_dedup
from tenderline.llm.arrays import Ragged, mix64
from tenderline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tenderline.llm.super_minhash import build_shingle_sets, compute_signatures
from tenderline.llm.union_find import find_connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    generate_rare_word,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_dataframe, collect_records


def shingles(text, size):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def reference_near_dedup(texts: dict, shingle_size: int) -> dict:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        overlap = (
            len(sets[a] & sets[b])
            if 2 * len(sets[a]) > len(sets[b]) > len(sets[a]) / 2
            else 0
        )
        if overlap and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: dict(
            doc_id=doc_id,
            n_shingles=len(sets[doc_id]),
            component_id=min(group),
            kept=min(group) == doc_id,
        )
        for doc_id, group in groups.items()
    }


def mutate_text(rng, text, n_changes):
    words = text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = generate_rare_word(rng)
    return " ".join(words)


def test_signatures_match_reference_without_early_stopping():
    size, rng = 16, Random(0)
    sets = build_shingle_sets(
        pa.array([generate_text(rng, n_words) for n_words in (1, 3, 0, 20, 400)]), 1
    )
    for elements, signature in zip(sets, compute_signatures(sets, size)):
        expected = [2**64 - 1] * size
        for element in elements:
            permutation = list(range(size))
            for rank in range(size):
                draw = int(mix64(np.array([element]), seed=rank + 1)[0])
                swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(
        2**64, size=(2000, 40), dtype=np.uint64
    )
    subsets = elements[:, :30], elements[:, 10:]
    left, right = (
        Ragged.of_sizes(subset.ravel(), np.full(2000, 30)) for subset in subsets
    )
    estimates = (compute_signatures(left, 128) == compute_signatures(right, 128)).mean(
        axis=1
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_groups_match_brute_force_on_clusters_chains_and_edge_cases(cramped_spark):
    rng = Random(1)
    original = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    passage = generate_text(rng, 80)
    for _ in range(40):
        chain.append(mutate_text(rng, chain[-1], 2))
    numbered_words = [f"w{i}" for i in range(14)]
    texts = [
        *(mutate_text(rng, original, rng.randint(1, 5)) for _ in range(120)),
        *chain,
        *(f"{passage} {generate_text(rng, rng.randint(8, 40))}" for _ in range(60)),
        *[generate_text(rng, 30)] * 100,
        *(" ".join(numbered_words[:length]) for length in (11, 13)),
        *("Short ONE", "short\tone", "É b", "é b"),
        *EDGE_CASE_TEXTS * 2,
        *(lambda text: [text, mutate_text(rng, text, 500)])(generate_text(rng, 40_000)),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(cramped_spark, texts).repartition(4),
        SimilarityConfig(shingle_words=4),
    )
    assert collect_by_doc_id(groups_df) == reference_near_dedup(
        dict(enumerate(texts)), 4
    )


def test_large_groups_and_common_passages_require_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    rng = Random(2)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 100)
    near_duplicates = [mutate_text(rng, original, 1) for _ in range(1500)]
    partial_matches = [f"{passage} {generate_text(rng, 40)}" for _ in range(1500)]
    assert (
        find_near_duplicate_groups(documents(spark, near_duplicates + partial_matches))
        .where("kept")
        .count()
        == 1501
    )
    assert sum(pair_counts) < 5 * 3000


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rng = Random(3)
    text = generate_text(rng, 100)
    other = generate_text(rng, 100)
    texts = [text, text, mutate_text(rng, text, 1), text, other, None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[5, 5, 9, None, -2, 7, 8])
    )
    deduped_df = drop_near_duplicates(docs)
    assert [row["doc_id"] for row in collect_records(deduped_df.orderBy("doc_id"))] == [
        None,
        -2,
        5,
        7,
        8,
    ]
    assert deduped_df.dtypes == docs.dtypes


def test_union_find_merges_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("tenderline.llm.union_find.NODES_IN_MEMORY", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = Random(4).sample(range(200), 200)
    edges = make_dataframe(session, a=[*path[:-1], 500, 500], b=[*path[1:], 501, 500])
    assert dict(find_connected_components(edges).collect()) == dict.fromkeys(
        range(1, 200), 0
    ) | {501: 500}


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
