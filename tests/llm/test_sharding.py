import zlib
from collections import Counter
from random import Random

import pytest

from tenderline.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    measure_documents,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    spark_hash,
    with_conflicting_columns,
)
from tests.support import collect_records

HOT_TEXT = generate_text(Random(0), 50)
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(generate_text(Random(seed), seed % 100) for seed in range(2000)),
    *[HOT_TEXT] * 1000,
]


@pytest.fixture(scope="module")
def sizes(spark):
    return measure_documents(
        with_conflicting_columns(documents(spark, TEXTS)).repartition(3)
    )


def compute_skew_ratio(rows) -> float:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_shards_are_balanced_with_contiguous_positions_despite_hot_key(
    spark, sizes, tmp_path
):
    rows = collect_records(
        assign_shards(
            sizes, SlotMapStore(spark, str(tmp_path)).rebalance(sizes, 8)
        ).orderBy("doc_id")
    )
    contents = [(text or "").encode() for text in TEXTS]
    expected = [(len(content) + 1, zlib.crc32(content)) for content in contents]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected
    assert compute_skew_ratio(rows) < 1.011
    for shard in range(8):
        positions = sorted(row["position"] for row in rows if row["shard"] == shard)
        assert positions and positions == list(range(len(positions)))
    shards_per_text = Counter(
        text for text, _ in {(text, row["shard"]) for text, row in zip(TEXTS, rows)}
    )
    assert {text for text, n_shards in shards_per_text.items() if n_shards > 1} == {
        HOT_TEXT
    }


@pytest.mark.parametrize(
    "copies, n_split",
    [([6000], 1), ([2500], 0), ([6000, 5900, 5800, 5700, 5600], 1), ([1000] * 24, 0)],
)
def test_slot_map_splits_only_overflowing_groups_and_assigns_every_row(
    spark, tmp_path, copies, n_split
):
    texts = [f"pair {i:05d}" for i in range(6000)] * 2
    texts += [f"large {i:04d}" for i, count in enumerate(copies) for _ in range(count)]
    sizes = measure_documents(documents(spark, texts))
    store = SlotMapStore(spark, str(tmp_path), virtual_slots=128)
    slot_map = store.rebalance(sizes, 4)
    rows = collect_records(slot_map.locate(sizes).orderBy("doc_id"))
    shards_per_text = Counter(
        text for text, _ in {(text, row["shard"]) for text, row in zip(texts, rows)}
    )
    split_texts = {text for text, n_shards in shards_per_text.items() if n_shards > 1}
    assert split_texts == {text for text, row in zip(texts, rows) if row["is_split"]}
    assert len(split_texts) == n_split and compute_skew_ratio(rows) < 1.03
    assert store.load(1) == slot_map and (len(copies) < 24 or slot_map.pinned)
    for doc_id, (text, row) in enumerate(zip(texts, rows)):
        crc = zlib.crc32(text.encode())
        shard_key = (
            spark_hash(doc_id, crc)
            if text in split_texts
            else spark_hash(crc, len(text) + 1)
        )
        assert (
            row["shard"]
            == slot_map.shard_of[slot_map.pinned.get(shard_key, shard_key % 128)]
        )


def test_rebalance_minimizes_data_movement_and_retains_all_versions(
    spark, sizes, tmp_path
):
    slot_maps = [
        SlotMapStore(spark, str(tmp_path)).rebalance(sizes, n_shards)
        for n_shards in (8, 8, 9, 7)
    ]
    store = SlotMapStore(spark, str(tmp_path))
    assert [store.load(version) for version in store.versions()] == slot_maps
    assert slot_maps[1].moved_slots(slot_maps[0]) == []

    baseline, scaled_up, scaled_down = (
        collect_by_doc_id(slot_map.locate(sizes)) for slot_map in slot_maps[1:]
    )
    assert (
        max(
            compute_skew_ratio(scaled_up.values()),
            compute_skew_ratio(scaled_down.values()),
        )
        < 1.011
    )
    assert {
        row["shard"]
        for doc_id, row in scaled_up.items()
        if row["shard"] != baseline[doc_id]["shard"]
    } == {8}
    assert {
        row["shard"]
        for doc_id, row in scaled_up.items()
        if row["shard"] != scaled_down[doc_id]["shard"]
    } == {7, 8}


def test_oversized_slot_does_not_block_rebalancing_other_slots():
    assert Counter(
        rebalance_slots([100, *[1] * 10], (0, *[1] * 10), 3, tolerance=0)
    ) == {0: 1, 1: 5, 2: 5}


def test_duplicate_rows_and_null_ids_are_written_to_assigned_shards(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, ["a", "a", None, "b" * 10**6], doc_id=[1, 1, None, 2])
    )
    slot_map = SlotMapStore(spark, str(tmp_path / "map")).rebalance(
        measure_documents(docs), 2
    )
    assigned_df = assign_shards(measure_documents(docs), slot_map)
    assert assigned_df.select("shard", "position").distinct().count() == 4
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(docs.columns)
    actual, expected = (
        Counter(df.select("doc_id", "shard").collect())
        for df in (written_df, assigned_df)
    )
    assert actual == expected


def test_empty_table(spark, tmp_path):
    empty_df = measure_documents(documents(spark, []))
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(empty_df, 8)
    assert set(Counter(slot_map.shard_of).values()) == {512}
    assert assign_shards(empty_df, slot_map).collect() == []
