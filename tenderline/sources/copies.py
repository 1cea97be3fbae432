"""Persistent copies of input tables, sorted by lookup key and synced incrementally with their source files.

Every copied row is tagged with the `origin` of its source file. A new file is read once. Rows from
a modified or deleted file are retracted by origin, without affecting other rows. Diffing the
retracted rows against the newly ingested ones gives the exact changes to the table.

A file is identified by its path, size and modification time. A table that is not backed by a folder
of files cannot be tracked this way, and is read and compared in full on every sync.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import is_in, named, typed_null
from tenderline.operators.key_sets import MAX_LISTED_KEYS, KeySet
from tenderline.operators.relational import find_differing_rows, union_all
from tenderline.sources.commits import PendingCommit, Reduction, Snapshot, Table
from tenderline.sources.concurrency import map_concurrently
from tenderline.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import InputError, Tables

FILES_TABLE = Table(
    "files",
    "file_id",
    {
        "source": "string",
        "file_id": "bigint",
        "origin": "bigint",
        "standing": "string",
        "modified": "bigint",
    },
    is_clustered=False,
)
NEW, KEPT, GONE = "new", "kept", "gone"

# A copy is rewritten to purge retracted rows once its retracted files reach this limit or the unchanged file count.
MAX_RETRACTED_FILES = 5_000

Difference = Callable[[], DataFrame]


@dataclass(frozen=True)
class Copy:
    """A copy of input table `source`, sorted by `key`. `reduce` may drop unused data, but must keep `origin`.

    `condense` may then aggregate rows with the same `key` and `origin`; see `PendingCommit.add`. A copy derived
    from another via `made_from` reduces the rows ingested by its parent instead of rereading the source files.
    """

    source: str
    key: str
    reduce: Reduction = lambda rows: rows
    condense: Reduction | None = None
    made_from: "Copy | None" = None

    @property
    def table(self) -> Table:
        """The table that stores this copy."""
        return Table(f"{self.source}-by-{self.key}", self.key)

    def read(self, snapshot: Snapshot, keys: KeySet | None = None) -> DataFrame:
        """Read the copy, excluding retracted rows and optionally filtering by `keys`."""
        rows = snapshot.read(self.table, keys=keys)
        retracted_origins = snapshot.manifest.notes.get(self.table.name)
        return (
            rows.where(~is_in("origin", retracted_origins))
            if retracted_origins
            else rows
        )


class FileChangeSummary(NamedTuple):
    """Counts of a table's new, unchanged and removed files, and the earliest modification time of a new file."""

    source: str
    new: int = 0
    kept: int = 0
    gone: int = 0
    oldest_new: int | None = None


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the `file_id` and `modified` time of each file under `path`, without opening the files."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_columns = named(
        file_id=_file_id(), modified=F.unix_micros("_metadata.file_modification_time")
    )
    return files.select(metadata_columns).coalesce(
        spark.sparkContext.defaultParallelism
    )


def sync_copies(
    commit: PendingCommit, tables: Tables, copies: Collection[Copy]
) -> dict[str, Difference]:
    """Sync the `copies` in `commit` with the current source files of `tables`.

    Returns:
        For each table whose files have changed, a function that returns the rows added to or removed
        from its first copy. Rows that have only moved to another file are excluded.
    """
    sources = list(dict.fromkeys(copy.source for copy in copies))
    files = _diff_files(commit, tables, sources)
    initial_loads = {
        copy.source: FileChangeSummary(copy.source)
        for copy in copies
        if not commit.parts(copy.table)
    }
    # When a change is certain, skip the pre-check so the file diff is evaluated only once, as it is written.
    force_sync = bool(initial_loads) or not all(map(tables.location, sources))
    detected_changes = [] if force_sync else _changes(files)
    if not (force_sync or detected_changes):
        return {}
    files = commit.read(
        FILES_TABLE,
        [commit.add(FILES_TABLE, files, replacing=commit.parts(FILES_TABLE))],
    )
    changes = initial_loads | {
        change.source: change for change in detected_changes or _changes(files)
    }
    reopened_tables = tables.reopened()
    stale_copies = [
        copy for copy in copies if copy.source in changes and not copy.made_from
    ]
    changed_files = files.where(F.col("standing") != KEPT).take(MAX_LISTED_KEYS + 1)

    def get_origins(source: str, status: str) -> KeySet:
        origins_df = files.where(
            (F.col("source") == source) & (F.col("standing") == status)
        ).select("origin")
        origin_ids = [
            file.origin
            for file in changed_files
            if (file.source, file.standing) == (source, status)
        ]
        return KeySet(
            origins_df, origin_ids if len(changed_files) <= MAX_LISTED_KEYS else None
        )

    def sync_copy(copy: Copy) -> Difference:
        change = changes[copy.source]
        removed_origins = get_origins(copy.source, GONE)
        incoming_df = copy.reduce(
            _read_new_files(
                commit, reopened_tables, change, get_origins(copy.source, NEW)
            )
        )
        written_df, diff_func = _take_in(
            commit, copy, incoming_df, removed_origins, change.kept
        )
        for derived_copy in (other for other in copies if other.made_from == copy):
            _take_in(
                commit,
                derived_copy,
                derived_copy.reduce(written_df),
                removed_origins,
                change.kept,
            )
        return diff_func

    diff_funcs = map_concurrently(commit.spark, sync_copy, stale_copies)
    synced_files = files.where(
        F.col("source").isin(*changes) & (F.col("standing") != GONE)
    )
    if stale_file := synced_files.join(
        _listed(commit, tables, changes), ["source", "file_id"], "left_anti"
    ).first():
        raise InputError(
            f"a file of table {stale_file.source} changed while it was read; run again"
        )
    first_copy_indexes = {
        source: [copy.source for copy in stale_copies].index(source)
        for source in changes
    }
    return {source: diff_funcs[index] for source, index in first_copy_indexes.items()}


def is_up_to_date(snapshot: Snapshot, tables: Tables, source: str) -> bool:
    """Return whether the copies of table `source` are known to be in sync with its current files."""
    is_tracked = tables.location(source) and snapshot.parts(FILES_TABLE)
    return bool(is_tracked) and not _changes(_diff_files(snapshot, tables, [source]))


def _listed(snapshot: Snapshot, tables: Tables, sources: Collection[str]) -> DataFrame:
    def list_source_files(source: str) -> DataFrame:
        if path := tables.location(source):
            return list_files(snapshot.spark, path).withColumn("source", F.lit(source))
        placeholder_columns = named(
            file_id=_commit_no(snapshot),
            modified=typed_null("bigint"),
            source=F.lit(source),
        )
        return snapshot.spark.range(1, numPartitions=1).select(placeholder_columns)

    return union_all(map_concurrently(snapshot.spark, list_source_files, sources))


def _diff_files(
    snapshot: Snapshot, tables: Tables, sources: Collection[str]
) -> DataFrame:
    """Diff current against tracked files, with each status in `standing`. A file that reappears gets a new origin."""
    tracked_files = snapshot.read(FILES_TABLE).where(
        F.col("source").isin(*sources) & (F.col("standing") != GONE)
    )
    current_files = _listed(snapshot, tables, sources).withColumn(
        "is_there", F.lit(True)
    )
    status = (
        F.when(F.isnull("is_there"), GONE).when(F.isnull("origin"), NEW).otherwise(KEPT)
    )
    diff_columns = {
        "standing": status,
        "origin": F.coalesce("origin", _origin(F.col("file_id"), snapshot)),
    }
    return current_files.join(
        tracked_files.drop("modified"), ["source", "file_id"], "full"
    ).withColumns(diff_columns)


def _changes(files: DataFrame) -> list[FileChangeSummary]:
    """Return a change summary for each table with new or removed files."""
    counts = {
        status: F.count_if(F.col("standing") == status) for status in (NEW, KEPT, GONE)
    }
    oldest_new_mtime = F.min(F.when(F.col("standing") == NEW, F.col("modified")))
    summary_df = files.groupBy("source").agg(*named(**counts), oldest_new_mtime)
    return [
        FileChangeSummary(*row) for row in summary_df.where("new + gone > 0").collect()
    ]


def _read_new_files(
    commit: PendingCommit, tables: Tables, change: FileChangeSummary, new: KeySet
) -> DataFrame:
    """Read the `new` files, tagging each row with its `origin`. The filters let Spark prune the other files."""
    rows = tables[change.source]
    file_id = _commit_no(commit)
    if tables.location(change.source):
        oldest_new_mtime = F.timestamp_micros(F.lit(change.oldest_new).cast("bigint"))
        rows = rows.where(F.col("_metadata.file_modification_time") >= oldest_new_mtime)
        file_id = _file_id()
    columns = (SCHEMAS | OPTIONAL_SCHEMAS)[change.source]
    return new.restrict(
        rows.select(*columns, _origin(file_id, commit).alias("origin")), "origin"
    )


def _take_in(
    commit: PendingCommit,
    copy: Copy,
    incoming_df: DataFrame,
    removed: KeySet,
    kept: int,
) -> tuple[DataFrame, Difference]:
    """Append `incoming_df` and retract the `removed` origins. Return the written rows and a lazy diff of the copy."""
    table, notes = copy.table, commit.manifest.notes
    existing_df = (
        copy.read(commit) if commit.parts(table) else incoming_df.where("false")
    )
    retracted_origins = notes.pop(table.name, [])
    if len(retracted_origins) + removed.size < min(kept, MAX_RETRACTED_FILES):
        notes[table.name] = retracted_origins + [
            origin for (origin,) in removed.keys.take(removed.size)
        ]
    else:
        commit.drop(table)
        if kept:
            commit.add(table, removed.exclude(existing_df, "origin"))
    written_df = commit.read(
        table, [commit.add(table, incoming_df, condense=copy.condense)]
    )
    commit.merge(table)
    old_df = removed.restrict(existing_df, "origin").drop("origin")
    new_df = written_df.drop("origin")
    return written_df, lambda: (
        materialize(find_differing_rows(old_df, new_df), "differences")
        if removed.size
        else new_df
    )


def _file_id() -> Column:
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def _origin(file_id: Column, snapshot: Snapshot) -> Column:
    return F.xxhash64(file_id, _commit_no(snapshot))


def _commit_no(snapshot: Snapshot) -> Column:
    return F.lit(snapshot.manifest.commit_no).cast("bigint")
