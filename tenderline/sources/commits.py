"""Atomic commits across multiple Parquet tables.

    <table>/<manifest>-<random>/    a part: an immutable folder of Parquet files
    manifests/<manifest>.json       the parts that make up each table as of this manifest
    names/<name>/<manifest>         a pointer from a commit name to a candidate manifest

A commit writes new, unreferenced parts and then creates the next manifest. No folder renames are
needed, so object stores are supported. Compaction leaves the parts that it replaces in place, so
in-flight readers can finish on their original snapshot. Only one writer at a time is supported.
"""

import json
import time
from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import union_all
from tenderline.operators.skew import find_hot_keys, is_small
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.schemas import to_ddl
from tenderline.sources.sinks import (
    COMPACTION_THRESHOLD,
    format_batch_name,
    validate_batch_name,
    find_compaction_start,
)

# Maximum time that a reader may keep using a snapshot.
READER_GRACE_PERIOD = timedelta(days=1)

# Keep dictionary pages small, so a key lookup reads little beyond the matching data pages.
CLUSTERED_OPTIONS = {"parquet.dictionary.page.size": 32 << 10, "compression": "zstd"}
CLUSTERED_RANGES = 256

# Lookups seek between pages, so Spark's 64 KB of read-ahead would be wasted. A mounted file system
# only applies the buffer size when it is initialised, so the file system cache is disabled.
LOOKUP_OPTIONS = {"io.file.buffer.size": 512, "fs.file.impl.disable.cache": True}
KEY_RANGES_FILE = "_key-ranges.json"
RANGE_KEY_TYPES = ("int", "bigint", "string")

Reduction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """The definition of a table in a `CommitLog`.

    Attributes:
        key: The lookup key column.
        columns: Column names and types. Defaults to the schema of the most recent write.
        is_clustered: Whether all parts are sorted by key, rather than only compacted parts.
        combine: A reduction applied during compaction, if later rows can supersede earlier ones. Such a table is
            compacted once the newer parts exceed an older one in size, so it stays within twice its largest part.
        is_divided: Whether parts are partitioned by key on disk instead of being sorted by it.
        page_rows: Maximum rows per Parquet page in a sorted part. Lookups read whole pages, so use fewer
            for wide tables.
    """

    name: str
    key: str
    columns: Mapping[str, str] | None = None
    is_clustered: bool = True
    combine: Reduction | None = None
    is_divided: bool = False
    page_rows: int = 1000


@dataclass(frozen=True)
class Part:
    """A data folder of `size` bytes containing rows from commits `first` through `last`."""

    folder: str
    first: int
    last: int
    size: int
    has_key_ranges: bool


@dataclass
class Manifest:
    """The state of all tables. `notes` holds caller-defined metadata that is committed with the data."""

    number: int = 0
    commit_no: int = 0
    name: str | None = None
    written_at: float = 0.0
    parts: dict[str, list[Part]] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        """The folders of all parts."""
        return {part.folder for parts in self.parts.values() for part in parts}


class Snapshot:
    """An immutable view of the tables as of one manifest."""

    def __init__(self, spark: SparkSession, folder: HadoopFolder, manifest: Manifest):
        self.spark = spark
        self.manifest = manifest
        self._folder = folder

    def parts(self, table: Table) -> list[Part]:
        """Return the parts of `table`, oldest first."""
        return self.manifest.parts.get(table.name, [])

    def read(
        self,
        table: Table,
        parts: Sequence[Part] | None = None,
        keys: KeySet | None = None,
    ) -> DataFrame:
        """Read `table`, or only the given `parts`. Filtering by `keys` skips non-matching files and pages."""
        selected_parts = self.parts(table) if parts is None else parts
        paths = [
            f"{self._folder.path}/{path}"
            for part in selected_parts
            for path in self._paths(part, keys)
        ]
        schema = (
            to_ddl(table.columns)
            if table.columns
            else self.manifest.schemas[table.name]
        )
        if paths and table.is_divided:
            # Partition discovery handles one root path at a time, and puts the partition column last.
            rows = union_all(
                self.spark.read.schema(schema).parquet(path) for path in paths
            )
            rows = rows.select(*(table.columns or rows.columns))
        elif paths:
            options = {} if keys is None or not keys.is_listed else LOOKUP_OPTIONS
            rows = self.spark.read.schema(schema).options(**options).parquet(*paths)
        else:
            rows = self.spark.range(1).select(
                F.from_json(F.lit("{}"), schema).alias("row")
            )
            return rows.select("row.*").where("false")
        return rows if keys is None else keys.seek(rows, table.key, CLUSTERED_RANGES)

    def _paths(self, part: Part, keys: KeySet | None) -> list[str]:
        if keys is None or not part.has_key_ranges:
            return [part.folder]
        key_ranges = json.loads(self._folder.read(f"{part.folder}/{KEY_RANGES_FILE}"))
        return [
            f"{part.folder}/{name}"
            for name, low, high in key_ranges
            if keys.may_lie_between(low, high)
        ]


class PendingCommit(Snapshot):
    """An in-progress commit. It reads its own writes, which are invisible to other readers until published."""

    def __init__(
        self,
        spark: SparkSession,
        folder: HadoopFolder,
        manifest: Manifest,
        written: set[str],
    ):
        super().__init__(spark, folder, manifest)
        self._written = written

    def add(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Sequence[Part] = (),
        commits: range | None = None,
        condense: Reduction | None = None,
    ) -> Part:
        """Write `rows` as the newest part of `table`. By default the part is attributed to this commit.

        Args:
            condense: An aggregation to apply first, grouped by the key and any other columns. It reuses the
                shuffle that sorts the table, unless a hot key requires pre-aggregation before shuffling.
        """
        is_sorted = table.is_clustered and not table.is_divided
        is_ranged = bool(
            condense
            and is_sorted
            and not is_small(rows)
            and not find_hot_keys(rows, table.key)
        )
        if condense:
            rows = condense(rows.repartitionByRange(table.key) if is_ranged else rows)
        if table.columns:
            rows = rows.select(
                [
                    F.col(name).cast(data_type)
                    for name, data_type in table.columns.items()
                ]
            )
        else:
            self.manifest.schemas[table.name] = to_ddl(dict(rows.dtypes))
        folder = self._folder.reserve(
            f"{table.name}/{format_batch_name(self.manifest.number)}-"
        )
        self._written.add(folder)
        _writer(rows, table, is_ranged).parquet(f"{self._folder.path}/{folder}")

        first_commit, last_commit = (
            (commits[0], commits[-1]) if commits else (self.manifest.commit_no,) * 2
        )
        part = Part(
            folder,
            first_commit,
            last_commit,
            self._folder.size(folder),
            has_key_ranges=False,
        )
        key_type = dict(rows.dtypes)[table.key]
        if (
            is_sorted
            and key_type in RANGE_KEY_TYPES
            and not is_small(written_df := self.read(table, [part]))
        ):
            self._folder.create(
                f"{folder}/{KEY_RANGES_FILE}", _key_ranges(written_df, table.key)
            )
            part = replace(part, has_key_ranges=True)
        retained_parts = [
            existing for existing in self.parts(table) if existing not in replacing
        ]
        self.manifest.parts[table.name] = [*retained_parts, part]
        return part

    def drop(self, table: Table) -> None:
        """Remove all parts of `table` from the manifest. Their files are retained for in-flight readers."""
        self.manifest.parts[table.name] = []

    def merge(self, table: Table, merge_every: int = COMPACTION_THRESHOLD) -> None:
        """Compact the newest parts of `table` into one, if `find_compaction_start` selects any."""
        parts = self.parts(table)
        start = find_compaction_start(
            [part.size for part in parts], 2 if table.combine else merge_every
        )
        if start is None:
            return
        rows = self.read(table, parts[start:])
        commits = range(parts[start].first, parts[-1].last + 1)
        compacted_df = table.combine(rows) if table.combine else rows
        self.add(
            replace(table, is_clustered=True), compacted_df, parts[start:], commits
        )


class CommitLog:
    """A manifest-based transaction log for the tables under `path`."""

    def __init__(
        self, spark: SparkSession, path: str, patience: timedelta = READER_GRACE_PERIOD
    ):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self._patience = patience
        self._own_folders: set[str] = set()
        self._own_superseded: deque[tuple[float, str]] = deque()

    def latest(self) -> Snapshot:
        """Return the latest snapshot of the tables."""
        return Snapshot(
            self.spark, self._folder, next(self._manifests(self._last_number()))
        )

    def find(self, name: str) -> int | None:
        """Return the commit number for `name`, or None if the commit does not exist or was interrupted."""
        attempts = HadoopFolder(
            self.spark, f"{self._folder.path}/names/{validate_batch_name(name)}"
        ).names()
        manifests = filter(None, (self._load(int(number)) for number in attempts))
        return next(
            (manifest.commit_no for manifest in manifests if manifest.name == name),
            None,
        )

    def names(self, prefix: str = "") -> list[str]:
        """List the commit names that start with `prefix`, ordered by commit number."""
        attempted_names = HadoopFolder(self.spark, f"{self._folder.path}/names").names(
            prefix
        )
        commit_numbers = {name: self.find(name) for name in attempted_names}
        return sorted(
            filter(commit_numbers.get, attempted_names), key=commit_numbers.get
        )

    @contextmanager
    def commit(
        self, name: str | None = None, is_numbered: bool = True
    ) -> Iterator[PendingCommit]:
        """Yield a pending commit and publish it unless the block raises. Unnamed no-op commits are skipped.

        Pass `is_numbered=False` for commits that only reorganise existing rows. Raises `FileExistsError`,
        without publishing anything, if another writer has committed in the meantime.
        """
        last_number = self._last_number()
        base_manifest = next(self._manifests(last_number))
        new_manifest = replace(
            deepcopy(base_manifest), number=last_number + 1, name=name
        )
        new_manifest.commit_no += is_numbered
        yield PendingCommit(self.spark, self._folder, new_manifest, self._own_folders)
        if name is None and (new_manifest.parts, new_manifest.notes) == (
            base_manifest.parts,
            base_manifest.notes,
        ):
            return
        if name and not self._folder.holds(
            pointer := f"names/{validate_batch_name(name)}/{new_manifest.number}"
        ):
            self._folder.create(pointer, b"")
        new_manifest.written_at = time.time()
        self._folder.create(
            _get_manifest_path(new_manifest.number),
            json.dumps(asdict(new_manifest)).encode(),
        )
        self._tidy(new_manifest)

    def superseded(self, patience: timedelta | None = None) -> list[str]:
        """List the paths of deletable parts, which no snapshot within the grace period `patience` references.

        These are parts replaced by compaction or retraction, and parts orphaned by interrupted commits.
        """
        cutoff = (
            time.time()
            - (self._patience if patience is None else patience).total_seconds()
        )
        latest, referenced_folders = self.latest().manifest, set()
        for manifest in self._manifests(latest.number):
            referenced_folders |= manifest.folders
            if manifest.written_at <= cutoff:
                break
        return [
            f"{self._folder.path}/{table}/{name}"
            for table in sorted(latest.parts)
            for name in HadoopFolder(self.spark, f"{self._folder.path}/{table}").names(
                "[0-9]"
            )
            # A part for a later manifest may belong to a commit that is still in progress.
            if name < format_batch_name(latest.number + 1)
            and f"{table}/{name}" not in referenced_folders
        ]

    def _tidy(self, latest: Manifest) -> None:
        """Garbage-collect a long-running writer's own superseded parts once the grace period has expired."""
        self._own_superseded.extend(
            (latest.written_at, folder) for folder in self._own_folders - latest.folders
        )
        self._own_folders &= latest.folders
        cutoff = time.time() - self._patience.total_seconds()
        while self._own_superseded and self._own_superseded[0][0] < cutoff:
            self._folder.retire(self._own_superseded.popleft()[1])

    def _last_number(self) -> int:
        """Find the last manifest number by exponential search. Numbers are contiguous, so no listing is needed."""

        def is_unused(number: int) -> bool:
            return not self._folder.holds(_get_manifest_path(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _manifests(self, last_number: int) -> Iterator[Manifest]:
        """Yield the valid manifests up to `last_number`, newest first, followed by an empty manifest."""
        yield from filter(None, map(self._load, range(last_number, 0, -1)))
        yield Manifest()

    def _load(self, number: int) -> Manifest | None:
        """Load a manifest, or return None if it is missing or was truncated by an interrupted write."""
        if not self._folder.holds(_get_manifest_path(number)):
            return None
        try:
            payload = json.loads(self._folder.read(_get_manifest_path(number)))
        except json.JSONDecodeError:
            return None
        parts = {
            table: [Part(**part) for part in entries]
            for table, entries in payload["parts"].items()
        }
        return Manifest(**payload | {"parts": parts})


def _get_manifest_path(number: int) -> str:
    return f"manifests/{format_batch_name(number)}.json"


def _writer(rows: DataFrame, table: Table, is_ranged: bool) -> DataFrameWriter:
    if table.is_divided:
        return rows.hint("rebalance", table.key).write.partitionBy(table.key)
    if not table.is_clustered:
        return rows.write
    partitioned_df = rows if is_ranged else _range_partition(rows, table.key)
    writer = partitioned_df.sortWithinPartitions(
        table.key, *rows.columns
    ).write.options(**CLUSTERED_OPTIONS)
    return writer.option("parquet.page.row.count.limit", table.page_rows)


def _range_partition(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition by `key`, salting with a row hash to spread hot keys across partitions."""
    return (
        rows.repartition(1)
        if is_small(rows)
        else rows.repartitionByRange(key, F.xxhash64(*rows.columns))
    )


def _key_ranges(rows: DataFrame, key: str) -> bytes:
    """Return a JSON list with the name, minimum key and maximum key of each file."""
    file_stats_df = (
        rows.where(F.isnotnull(key))
        .groupBy("_metadata.file_name")
        .agg(F.min(key), F.max(key))
    )
    return json.dumps(file_stats_df.collect()).encode()
