"""Partition documents into shards of nearly equal byte size that can be rebalanced cheaply.

Each document hashes to one of a fixed number of virtual slots, and a small versioned map assigns the
slots to shards. Rebalancing updates the map, so only documents in reassigned slots are moved.

Documents are hashed by text, which colocates duplicates in one shard. The map also tracks the few large
duplicate groups that cause skew: one that collides with another is pinned to a free slot, and a group is
split only if it fits in no shard, by salting the hash with the document id to spread it over all slots.
"""

import heapq
from bisect import bisect_left, insort
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import constant_array, is_in, named, translate
from tenderline.llm.frames import pack_rows, text_or_empty
from tenderline.llm.offsets import with_offsets
from tenderline.sources.scratch import materialize
from tenderline.sources.sinks import AppendTable, format_batch_name

VIRTUAL_SLOTS = 4096

# A group of duplicate texts is large when it exceeds this fraction of the target shard size.
LARGE_GROUP_SHARE = 0.1


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards, with overrides for split and pinned groups keyed by text hash."""

    version: int
    n_shards: int
    shard_of: tuple[int, ...]
    split: frozenset[int] = frozenset()
    pinned: dict[int, int] = field(default_factory=dict)

    def locate(self, sizes_df: DataFrame) -> DataFrame:
        """Add `is_split`, `virtual_slot` and `shard` columns to the output of `measure_documents`."""
        n_slots = F.lit(len(self.shard_of))
        is_split = is_in(_text_hash(), sorted(self.split))
        text_slot = F.coalesce(
            translate(_text_hash(), self.pinned, "int"), F.pmod(_text_hash(), n_slots)
        )
        slot = F.when(
            is_split, F.pmod(F.xxhash64("doc_id", "text_crc32"), n_slots)
        ).otherwise(text_slot)
        slotted_df = sizes_df.withColumns(
            {"is_split": is_split, "virtual_slot": slot.cast("int")}
        )
        return slotted_df.withColumn(
            "shard", constant_array(self.shard_of, "int")[F.col("virtual_slot")]
        )

    def slots_of(self, text_hash: int) -> range:
        """Return the slots that may contain documents with this text hash."""
        slot = self.pinned.get(text_hash, text_hash % len(self.shard_of))
        return (
            range(len(self.shard_of))
            if text_hash in self.split
            else range(slot, slot + 1)
        )

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots of the `previous` map whose documents must be reassigned."""
        moved = {
            slot
            for slot, shard in enumerate(self.shard_of)
            if shard != previous.shard_of[slot]
        }
        for text_hash in {*self.split, *self.pinned, *previous.split, *previous.pinned}:
            if self.slots_of(text_hash) != previous.slots_of(text_hash):
                moved.update(previous.slots_of(text_hash))
        return sorted(moved)


class SlotMapStore:
    """Versioned storage for slot maps. Each version is written atomically and is immutable."""

    COLUMNS = {
        "n_shards": "int",
        "shard_of": "array<int>",
        "bytes": "array<bigint>",
        "split": "array<bigint>",
        "pinned": "map<bigint,int>",
    }

    def __init__(
        self, spark: SparkSession, path: str, virtual_slots: int = VIRTUAL_SLOTS
    ):
        self._table = AppendTable(spark, path, self.COLUMNS)
        self._virtual_slots = virtual_slots

    def versions(self) -> list[int]:
        """Return the stored version numbers, oldest first."""
        return [int(batch) for batch in self._table.batches()]

    def load(self, version: int) -> SlotMap:
        """Load the given version of the slot map."""
        row = self._table.read([format_batch_name(version)]).first()
        return SlotMap(
            version, row.n_shards, tuple(row.shard_of), frozenset(row.split), row.pinned
        )

    def rebalance(
        self, sizes_df: DataFrame, n_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Store and return a new version that balances the output of `measure_documents` over `n_shards`.

        Slots keep their latest assignment, except for slots of removed shards, empty slots, and as many
        as must move to bring the shard sizes within `tolerance` of each other. If the input is empty,
        slots are assigned round-robin.
        """
        versions = self.versions()
        latest = (
            self.load(versions[-1])
            if versions
            else SlotMap(0, 0, (-1,) * self._virtual_slots)
        )
        if not 0 < n_shards <= len(latest.shard_of):
            raise ValueError(
                f"{len(latest.shard_of)} virtual slots cannot make {n_shards} shards"
            )
        base_map = SlotMap(latest.version + 1, n_shards, latest.shard_of)
        loads = _slot_bytes(sizes_df, base_map)
        target_bytes = loads.sum() / n_shards
        large_groups = _find_large_groups(
            base_map.locate(sizes_df), loads, LARGE_GROUP_SHARE * target_bytes
        )
        slot_map = _assign_large_groups(
            base_map, large_groups, room=(1 + tolerance) * target_bytes
        )
        if slot_map != base_map:
            loads = _slot_bytes(sizes_df, slot_map)

        shard_of = rebalance_slots(loads.tolist(), latest.shard_of, n_shards, tolerance)
        pinned_arrays = constant_array(slot_map.pinned, "bigint"), constant_array(
            slot_map.pinned.values(), "int"
        )
        array_values = {
            "shard_of": shard_of,
            "bytes": loads.tolist(),
            "split": sorted(slot_map.split),
        }
        array_columns = {
            name: constant_array(values, "bigint")
            for name, values in array_values.items()
        }
        columns = named(
            n_shards=F.lit(n_shards),
            pinned=F.map_from_arrays(*pinned_arrays),
            **array_columns,
        )
        single_row_df = self._table.spark.range(1, numPartitions=1)
        self._table.append(
            format_batch_name(slot_map.version), single_row_df.select(columns)
        )
        return replace(slot_map, shard_of=tuple(shard_of))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `size` and `text_crc32` for each row of `docs`, scanning the texts only once.

    The size is the text's length in UTF-8 bytes plus one for its separator. Null text is treated as
    empty, and other columns are ignored.
    """
    return materialize(docs.select("doc_id", *_size_and_checksum_columns()), "sizes")


def assign_shards(sizes_df: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add the `SlotMap.locate` columns and a contiguous per-shard `position` to `measure_documents` output.

    Duplicate rows get distinct positions.
    """
    sort_keys = ["doc_id", "text_crc32", "size"]
    assigned_df = with_offsets(
        slot_map.locate(sizes_df),
        F.lit(1),
        sort_keys,
        F.col("shard"),
        slot_map.n_shards,
    )
    return assigned_df.withColumnRenamed("offset", "position")


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write `docs` as evenly sized Parquet files partitioned by shard, replacing any existing `shard` column."""
    located_df = slot_map.locate(
        pack_rows(docs, "doc_id", "text").select(
            "doc_id", "row", *_size_and_checksum_columns()
        )
    )
    columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard"
    ]
    located_df.select(*columns, "shard").hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)


def rebalance_slots(
    loads: list[int], shard_of: tuple[int, ...], n_shards: int, tolerance: float
) -> list[int]:
    """Greedily reassign slots to balance their `loads` across shards with little data movement."""
    # Empty slots cost nothing to move, so assign them round-robin to spread future documents evenly.
    shard_of = [
        shard if loads[slot] else slot % n_shards for slot, shard in enumerate(shard_of)
    ]
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for load, slot in sorted((load, slot) for slot, load in enumerate(loads) if load):
        (
            shard_slots[shard_of[slot]]
            if 0 <= shard_of[slot] < n_shards
            else unassigned
        ).append((load, slot))
    shard_loads = [sum(load for load, _ in slots) for slots in shard_slots]

    def assign_slot(load: int, slot: int, shard: int) -> None:
        shard_of[slot] = shard
        shard_loads[shard] += load
        insort(shard_slots[shard], (load, slot))

    load_heap = sorted((total, shard) for shard, total in enumerate(shard_loads))
    for load, slot in reversed(unassigned):
        _, shard = load_heap[0]
        assign_slot(load, slot, shard)
        heapq.heapreplace(load_heap, (shard_loads[shard], shard))

    target_load = sum(loads) / n_shards
    source_shards = set(range(n_shards))
    while source_shards:
        source = max(source_shards, key=shard_loads.__getitem__)
        destination = shard_loads.index(min(shard_loads))
        imbalance = shard_loads[source] - shard_loads[destination]
        if imbalance <= tolerance * target_load:
            break
        # Pick the largest slot that takes neither shard past the target load, falling back to the smallest.
        max_transfer = min(
            shard_loads[source] - target_load, target_load - shard_loads[destination]
        )
        candidate_index = max(
            0, bisect_left(shard_slots[source], (max_transfer, len(loads))) - 1
        )
        if shard_slots[source][candidate_index][0] >= imbalance:
            source_shards.remove(source)
            continue
        load, slot = shard_slots[source].pop(candidate_index)
        shard_loads[source] -= load
        assign_slot(load, slot, destination)
    return shard_of


def _size_and_checksum_columns() -> list[Column]:
    content = text_or_empty().cast("binary")
    return named(
        size=F.octet_length(content).cast("bigint") + 1, text_crc32=F.crc32(content)
    )


def _text_hash() -> Column:
    return F.xxhash64("text_crc32", "size")


def _slot_bytes(sizes_df: DataFrame, slot_map: SlotMap) -> np.ndarray:
    slot_totals = (
        slot_map.locate(sizes_df).groupBy("virtual_slot").agg(F.sum("size")).toArrow()
    )
    loads = np.zeros(len(slot_map.shard_of), np.int64)
    loads[slot_totals[0].to_numpy()] = slot_totals[1].to_numpy()
    return loads


def _find_large_groups(
    located_df: DataFrame, loads: np.ndarray, min_bytes: float
) -> list[Row]:
    """Collect the few groups above `min_bytes`, largest first. Only slots above that size can contain one."""
    if not (large_slots := np.flatnonzero(loads > min_bytes).tolist()):
        return []
    aggs = named(bytes=F.sum("size"), is_divisible=F.min("doc_id") < F.max("doc_id"))
    groups_df = (
        located_df.where(is_in("virtual_slot", large_slots))
        .groupBy(_text_hash().alias("text_hash"))
        .agg(*aggs)
    )
    large_groups = groups_df.where(F.col("bytes") > min_bytes).collect()
    return sorted(large_groups, key=lambda group: (-group.bytes, group.text_hash))


def _assign_large_groups(slot_map: SlotMap, groups: list[Row], room: float) -> SlotMap:
    """Bin-pack `groups` into shards of `room` bytes. Split those that do not fit; give the rest distinct slots."""
    n_slots = len(slot_map.shard_of)
    load_heap = [0] * slot_map.n_shards
    split, pinned, used_slots = set(), {}, set()
    for group in groups:
        if group.is_divisible and load_heap[0] + group.bytes > room:
            split.add(group.text_hash)
            continue
        heapq.heapreplace(load_heap, load_heap[0] + group.bytes)
        default_slot = group.text_hash % n_slots
        probe_order = (
            slot % n_slots for slot in range(default_slot, default_slot + n_slots)
        )
        used_slots.add(
            free_slot := next(
                (slot for slot in probe_order if slot not in used_slots), default_slot
            )
        )
        if free_slot != default_slot:
            pinned[group.text_hash] = free_slot
    return replace(slot_map, split=frozenset(split), pinned=pinned)
