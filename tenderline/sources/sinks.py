"""Idempotent Parquet sinks that let a job restart without losing or duplicating rows.

Each table supports one writer at a time and requires a file system with atomic folder renames.
Published folders are immutable and are removed only once a compacted folder contains all their rows.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import typed_null
from tenderline.operators.relational import pick_one
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.schemas import to_ddl

BATCH_PREFIX = "batch="
BATCH_NAME = re.compile(r"[A-Za-z0-9_-][A-Za-z0-9_.-]*")
NUMBERED_NAME = re.compile(
    r"(?P<series>.*?)(?P<last>\d{12})(?:-from-(?P<first>\d{12}))?"
)

COMPACTION_THRESHOLD = 8


class Span(NamedTuple):
    """The inclusive range of IDs that a batch covers within a series. An unnumbered batch is its own series."""

    batch: str
    series: str
    first: int = -1
    last: int = -1

    @classmethod
    def of(cls, batch: str) -> "Span":
        """Parse a span from a batch name."""
        if match := NUMBERED_NAME.fullmatch(batch):
            return cls(
                batch,
                match["series"],
                int(match["first"] or match["last"]),
                int(match["last"]),
            )
        return cls(batch, batch)

    def reaches(self, other: "Span") -> bool:
        """Return whether this span is in the same series as `other` and contains its last batch ID."""
        return self.series == other.series and self.first <= other.last <= self.last


class AppendTable:
    """An append-only table of named batches, each published atomically.

    A batch is written to a staging folder that readers ignore and then renamed to `batch=<name>`, so any
    Parquet reader sees an ordinary partitioned table. Existing batch names are skipped,
    which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.columns = dict(columns)
        self._folder = HadoopFolder(spark, path)
        self._partition_by = list(partition_by)

    def batches(self) -> list[str]:
        """Return the sorted names of published batches, excluding those superseded by compaction."""
        return sorted(span.batch for span in _drop_contained_spans(self._spans()))

    def has(self, batch: str) -> bool:
        """Return whether `batch` has been published, even if it has since been compacted."""
        target_span = Span.of(validate_batch_name(batch))
        return self._folder.holds(BATCH_PREFIX + batch) or any(
            span.reaches(target_span) for span in self._spans()
        )

    def append(self, batch: str, rows: DataFrame, **options: int) -> None:
        """Publish `rows` as `batch` unless it already exists. `options` are passed to the Parquet writer."""
        if not self.has(batch):
            self._publish(batch, rows, options)

    def merge(
        self,
        series: str,
        merge_every: int,
        transform: Callable[[DataFrame], DataFrame],
        **options: int,
    ) -> None:
        """Compact the batches named with the prefix `series` and an increasing ID (see `format_batch_name`).

        The batches selected by `find_compaction_start` are passed through `transform` and rewritten as
        one folder. The latest batch is excluded because a stream may replay it.
        """
        candidates = [
            span
            for span in _drop_contained_spans(self._spans())
            if span.series == series
        ][:-1]
        sizes = (
            [self.size(span.batch) for span in candidates]
            if len(candidates) >= merge_every
            else []
        )
        if (start := find_compaction_start(sizes, merge_every)) is not None:
            name = f"{series}{format_batch_name(candidates[-1].last)}-from-{format_batch_name(candidates[start].first)}"
            rows = self.read_with_batch([span.batch for span in candidates[start:]])
            self._publish(name, transform(rows), options)
        spans = self._spans()
        for span in set(spans) - set(_drop_contained_spans(spans)):
            self.retire(span.batch)

    def size(self, batch: str) -> int:
        """Return the on-disk size of `batch` in bytes."""
        return self._folder.size(BATCH_PREFIX + batch)

    def retire(self, batch: str) -> None:
        """Remove `batch` from the table."""
        self._folder.retire(BATCH_PREFIX + batch)

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given `batches`, or all published batches by default."""
        return self.read_with_batch(batches).select(*self.columns)

    def read_with_batch(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Like `read`, but include each row's batch name in a `batch` column."""
        columns = self.columns | {"batch": "string"}
        batches = self.batches() if batches is None else batches
        if not batches:
            null_columns = [
                typed_null(data_type).alias(name) for name, data_type in columns.items()
            ]
            return self.spark.range(1).select(null_columns).where("false")
        paths = [f"{self._folder.path}/{BATCH_PREFIX}{batch}" for batch in batches]
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths)

    def _publish(self, batch: str, rows: DataFrame, options: Mapping[str, int]) -> None:
        typed_rows = rows.select(
            [F.col(name).cast(data_type) for name, data_type in self.columns.items()]
        )
        with self._folder.publishing(BATCH_PREFIX + batch) as staging_path:
            typed_rows.write.options(**options).partitionBy(self._partition_by).parquet(
                staging_path
            )

    def _spans(self) -> list[Span]:
        names = self._folder.names()
        return [
            Span.of(name.removeprefix(BATCH_PREFIX))
            for name in names
            if name.startswith(BATCH_PREFIX)
        ]


class CompactingTable:
    """A streaming sink that appends numbered batches and compacts them with `AppendTable.merge`."""

    WRITER_OPTIONS: Mapping[str, int] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str] = (),
        merge_every: int = COMPACTION_THRESHOLD,
    ):
        self.columns = dict(columns)
        self._table = AppendTable(spark, path, columns, partition_by)
        self._partition_by = list(partition_by)
        self._merge_every = merge_every

    def next_batch_id(self) -> int:
        """Return the last stored batch ID plus one."""
        return 1 + max(
            (Span.of(batch).last for batch in self._table.batches()), default=-1
        )

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been stored."""
        return batch_id < self.next_batch_id()

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append `rows`. Batch IDs must increase; a replayed batch is skipped.

        This may compact older batches, in which case DataFrames that reference them must be read again.
        """
        if not self.has(batch_id):
            self._table.append(format_batch_name(batch_id), rows, **self.WRITER_OPTIONS)
        self._table.merge("", self._merge_every, self._rewritten, **self.WRITER_OPTIONS)

    def stored(self) -> DataFrame:
        """Return the raw rows of all batches, without combining related rows."""
        return self._table.read()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by `batch_id`, which must be the latest batch."""
        return self._table.read([format_batch_name(batch_id)])

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current rows. `key_filter` runs at scan time and must keep or drop all rows of a key."""
        active_batches = self._table.batches()
        rows = key_filter(self._table.read_with_batch(active_batches))
        return (self._combined(rows) if len(active_batches) > 1 else rows).select(
            *self.columns
        )

    def _rewritten(self, rows: DataFrame) -> DataFrame:
        return self._arranged(self._combined(rows))

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self._partition_by)


class UpsertTable(CompactingTable):
    """A merge-on-read table that keeps the row with the highest `rank` for each key.

    By default this is the row from the latest batch. Each batch writes only its own rows, and readers
    deduplicate by key. Files are sorted by key and use small Parquet pages, so a filter on the
    first key column skips most pages.
    """

    WRITER_OPTIONS = {"parquet.page.row.count.limit": 1000}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        rank: Sequence[str] = ("batch",),
        merge_every: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, columns, merge_every=merge_every)
        self._keys = list(keys)
        self._rank = list(rank)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert `rows` by appending them as a batch. Keys must be unique within `rows`."""
        self.append(batch_id, rows.sortWithinPartitions(*self._keys))

    def _combined(self, rows: DataFrame) -> DataFrame:
        return pick_one(rows, self._keys, self._rank)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self._keys)


def format_batch_name(batch_id: int) -> str:
    """Zero-pad `batch_id` so that batch names sort in numeric order."""
    return f"{batch_id:012d}"


def validate_batch_name(batch: str) -> str:
    """Return `batch` if it is a valid folder name; otherwise raise `ValueError`."""
    if not BATCH_NAME.fullmatch(batch):
        raise ValueError(
            f"a name may hold letters, digits and '_.-' only, and not begin with '.': {batch!r}"
        )
    return batch


def find_compaction_start(sizes: Sequence[int], merge_every: int) -> int | None:
    """Return the index in the folder `sizes` (oldest first) to compact from, or None if no compaction is due.

    Compaction requires at least `merge_every` trailing folders whose oldest is no larger than the rest
    combined. Folder sizes at least double between tiers, so each row is rewritten a logarithmic number of
    times, and a large old folder is not rewritten until an equal volume of new data has arrived.
    """
    starts = range(len(sizes) - merge_every + 1)
    return next(
        (start for start in starts if sizes[start] <= sum(sizes[start + 1 :])), None
    )


def _drop_contained_spans(spans: Sequence[Span]) -> list[Span]:
    """Return the spans not contained in another span, oldest first within each series."""
    active_spans: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.series, span.first, -span.last)):
        if not (active_spans and active_spans[-1].reaches(span)):
            active_spans.append(span)
    return active_spans
