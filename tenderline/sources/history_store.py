"""Writable milestone history with numbered commits and snapshot isolation for readers."""

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.operators.history import (
    CURRENT_COLUMNS,
    build_change_feed,
    current_rows,
)
from tenderline.operators.key_sets import KeySet
from tenderline.operators.skew import is_small
from tenderline.sources.commits import CommitLog, PendingCommit, Snapshot, Table
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.schemas import SCHEMAS, TIMESTAMP, to_ddl
from tenderline.sources.sinks import BATCH_PREFIX, COMPACTION_THRESHOLD

HISTORY_COLUMNS = SCHEMAS["forecast_history"]
COMMIT_COLUMNS = {"commit_no": "int", "commit_name": "string"}
VERSION_FIELDS = {
    name: data_type
    for name, data_type in HISTORY_COLUMNS.items()
    if name not in ("history_id", "purchase_id", "created_at")
} | {"reason": "string", "old_date": "date"}
RUN_COLUMNS = {
    "purchase_id": "bigint",
    "code": "string",
    "status": "string",
    "card_id": "int",
    "error": "string",
    "rows_made": "bigint",
    "message": "string",
    "created_at": TIMESTAMP,
    "versions": f"array<struct<{to_ddl(VERSION_FIELDS)}>>",
}

HISTORY_TABLE = Table(
    "history", "purchase_id", HISTORY_COLUMNS | COMMIT_COLUMNS, is_clustered=False
)
RUNS_TABLE = Table(
    "runs", "purchase_id", RUN_COLUMNS | COMMIT_COLUMNS, is_clustered=False
)
CURRENT_TABLE = Table(
    "current",
    "purchase_id",
    {name: HISTORY_COLUMNS[name] for name in CURRENT_COLUMNS},
    combine=current_rows,
)
SET_ASIDE_TABLE = Table("set_aside", "history_id", HISTORY_COLUMNS, is_clustered=False)

# Name of the commit that contains all earlier history, including the base up to a recorded ID.
COMPACTED = "compacted"
COMPACTED_TABLE = replace(
    HISTORY_TABLE,
    columns=HISTORY_TABLE.columns | {"merged_rows": "bigint", "is_current": "boolean"},
)

# ID generation limits: writer tasks per commit, and rows that Spark can number within one task.
MAX_TASKS = 2**20
MAX_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class HistorySnapshot:
    """The history as of `commit_no`. Reads are unaffected by later commits or compactions.

    The `base` is owned by external systems and is treated as predating the first commit.
    """

    tables: Snapshot
    commit_no: int
    base: DataFrame

    @property
    def notes(self) -> dict[str, Any]:
        """Job metadata stored with the history. Changes made during a pending commit are saved with it."""
        return self.tables.manifest.notes

    def rows(self) -> DataFrame:
        """Return all versions, including those in the base."""
        return self.base.unionByName(self.added().select(*HISTORY_COLUMNS))

    def added(self, since: int = 0) -> DataFrame:
        """Return the versions added after commit `since`, with their `commit_no` and `commit_name`."""
        return self._committed(HISTORY_TABLE, since)

    def runs(self, since: int = 0) -> DataFrame:
        """Return each purchase's status and new versions for every run after commit `since`."""
        return self._committed(RUNS_TABLE, since)

    def set_aside(self) -> DataFrame:
        """Return the rows that compaction quarantined for a missing purchase or card."""
        return self.tables.read(SET_ASIDE_TABLE)

    def contenders(
        self, purchase_keys: KeySet | None = None, base: DataFrame | None = None
    ) -> DataFrame:
        """Return all current rows plus a few older versions, optionally filtered by `purchase_keys`.

        Args:
            base: Overrides the snapshot's base. Must already be filtered by `purchase_keys`.
        """
        parts = [
            part
            for part in self.tables.parts(CURRENT_TABLE)
            if part.last <= self.commit_no
        ]
        if base is None:
            base = (
                self.base
                if purchase_keys is None
                else purchase_keys.seek(self.base, "purchase_id")
            )
        df = base.select(*CURRENT_COLUMNS)
        last_applied = parts[-1].last if parts else 0
        if parts:
            df = df.union(self.tables.read(CURRENT_TABLE, parts, purchase_keys))
        if last_applied < self.commit_no:
            df = df.union(
                self._committed(HISTORY_TABLE, last_applied, purchase_keys).select(
                    *CURRENT_COLUMNS
                )
            )
        return df

    def contenders_for(self, df: DataFrame) -> DataFrame:
        """Return the candidate current rows for the purchases in `df`. A small history is not filtered."""
        candidates_df = self.contenders()
        return (
            candidates_df
            if is_small(candidates_df)
            else self.contenders(KeySet(df.select("purchase_id")))
        )

    def current(self, purchase_keys: KeySet | None = None) -> DataFrame:
        """Return the current row of each series, optionally filtered by `purchase_keys`."""
        return current_rows(self.contenders(purchase_keys))

    def changes(self, since: int = 0) -> DataFrame:
        """Return the changes to current rows made by each commit after `since`; see `build_change_feed`.

        After applying them, a consumer should pass this snapshot's `commit_no` as the next `since`.
        """
        added_df = self.added(since)
        return build_change_feed(
            replace(self, commit_no=since).contenders_for(added_df), added_df
        )

    def _committed(
        self, table: Table, since: int, purchase_keys: KeySet | None = None
    ) -> DataFrame:
        visible_parts = (
            part for part in self.tables.parts(table) if part.first <= self.commit_no
        )
        parts = [part for part in visible_parts if part.last > since]
        df = self.tables.read(table, parts, purchase_keys)
        return df.where(F.col("commit_no").between(since + 1, self.commit_no))


SnapshotTransform = Callable[[HistorySnapshot], DataFrame]


class HistoryStore:
    """A writable overlay on a read-only base history. New rows are stored separately, without copying the base.

    Commits are idempotent by name and numbered from 1. A run's versions and statuses are committed
    atomically. The store also materializes the current row of each series it has appended to, sorted by
    purchase, so runs and readers avoid scanning old versions. A compacted store reads only the base rows
    added since compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        base: DataFrame | None = None,
        merge_every: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._log = CommitLog(spark, self.path)
        self._base = base
        self._merge_every = merge_every
        if HadoopFolder(spark, f"{self.path}/{HISTORY_TABLE.name}").names(BATCH_PREFIX):
            raise FileExistsError(
                f"{self.path} has no manifests; append its table `history` to a new store"
            )

    def beside(self, base: DataFrame) -> "HistoryStore":
        """Return a shallow copy of this store that uses a refreshed `base`."""
        store = copy(self)
        store._base = base
        return store

    def snapshot(self, as_of: int | None = None) -> HistorySnapshot:
        """Return the latest snapshot, or the snapshot at commit number `as_of`."""
        tables = self._log.latest()
        if as_of is not None and not 0 <= as_of <= tables.manifest.commit_no:
            raise ValueError(
                f"there is no commit {as_of}; the last is {tables.manifest.commit_no}"
            )
        return self._snapshot_of(
            tables, tables.manifest.commit_no if as_of is None else as_of
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return all versions at commit `as_of`, which defaults to the latest commit."""
        return self.snapshot(as_of).rows()

    def commits(self, prefix: str = "") -> list[str]:
        """Return the commit names that start with `prefix`, oldest first."""
        return self._log.names(prefix)

    def superseded(self, retention: timedelta | None = None) -> list[str]:
        """Return the folders that can be deleted without losing committed rows; see `CommitLog.superseded`."""
        return self._log.superseded(retention)

    def append(self, name: str, transform: SnapshotTransform) -> DataFrame:
        """Idempotently commit the rows that `transform` derives from the latest snapshot and return them.

        A `history_id` is generated if the column is missing. An empty commit still consumes a commit number.
        """

        def write(commit: PendingCommit, before: HistorySnapshot) -> None:
            df = transform(before)
            if "history_id" not in df.columns:
                df = _with_new_ids(df, _get_max_id(before))
            commit.add(HISTORY_TABLE, _with_commit_metadata(df, commit))

        after = self._commit_once(name, write)
        return after.added(after.commit_no - 1).select(*HISTORY_COLUMNS)

    def record_run(
        self, run_id: str, transform: SnapshotTransform
    ) -> tuple[DataFrame, DataFrame]:
        """Idempotently commit the run results that `transform` derives from the latest snapshot, and their versions.

        Returns the run results, which must have `RUN_COLUMNS`, and the versions as stored history rows.
        """

        def write(commit: PendingCommit, before: HistorySnapshot) -> None:
            part, max_id = run_concurrently(
                commit.spark,
                lambda: commit.add(
                    RUNS_TABLE, _with_commit_metadata(transform(before), commit)
                ),
                lambda: _get_max_id(before),
            )
            versions_df = commit.read(RUNS_TABLE, [part]).select(
                "purchase_id", "created_at", F.inline("versions")
            )
            commit.add(
                HISTORY_TABLE,
                _with_commit_metadata(_with_new_ids(versions_df, max_id), commit),
            )

        after = self._commit_once(run_id, write)
        return after.runs(after.commit_no - 1), after.added(after.commit_no - 1).select(
            *HISTORY_COLUMNS
        )

    def absorb(
        self, compacted_df: DataFrame, quarantined_df: DataFrame, base: DataFrame
    ) -> DataFrame:
        """Idempotently initialize the store from a compacted history that includes `base` and return its rows."""

        def write(commit: PendingCommit, before: HistorySnapshot) -> None:
            if before.commit_no:
                raise FileExistsError(f"{self.path} already holds a history")
            before.notes["absorbed_id"] = base.agg(F.max("history_id")).first()[0]
            commit.add(SET_ASIDE_TABLE, quarantined_df)
            commit.add(COMPACTED_TABLE, _with_commit_metadata(compacted_df, commit))

        tables = self._commit_once(COMPACTED, write).tables
        return tables.read(COMPACTED_TABLE).where("commit_no = 1").drop(*COMMIT_COLUMNS)

    def update_current(self) -> None:
        """Apply recent commits to the `current` table. A new commit does this first if the backlog is large."""
        with self._log.commit(is_numbered=False) as commit:
            self._take_in(commit, even_if_few=True)

    def _commit_once(
        self, name: str, write: Callable[[PendingCommit, HistorySnapshot], None]
    ) -> HistorySnapshot:
        if (commit_no := self._log.find(name)) is None:
            with self._log.commit(is_numbered=False) as commit:
                self._take_in(commit, even_if_few=False)
                for table in (HISTORY_TABLE, RUNS_TABLE):
                    commit.merge(table, self._merge_every)
            with self._log.commit(name) as commit:
                commit_no = commit.manifest.commit_no
                write(commit, self._snapshot_of(commit, commit_no - 1))
        return self.snapshot(commit_no)

    def _take_in(self, commit: PendingCommit, even_if_few: bool) -> None:
        commit_no = commit.manifest.commit_no
        last_applied = max(
            (part.last for part in commit.parts(CURRENT_TABLE)), default=0
        )
        if last_applied == commit_no:
            return
        added_df = self._snapshot_of(commit, commit_no).added(last_applied)
        if even_if_few or not is_small(added_df):
            commit.add(
                CURRENT_TABLE,
                added_df,
                commits=range(last_applied + 1, commit_no + 1),
                condense=current_rows,
            )
            commit.merge(CURRENT_TABLE, self._merge_every)

    def _snapshot_of(self, tables: Snapshot, commit_no: int) -> HistorySnapshot:
        base = (
            tables.read(SET_ASIDE_TABLE, parts=[]) if self._base is None else self._base
        )
        if (max_compacted_id := tables.manifest.notes.get("absorbed_id")) is not None:
            base = base.where(F.col("history_id") > max_compacted_id)
        return HistorySnapshot(tables, commit_no, base)


def _with_commit_metadata(df: DataFrame, commit: PendingCommit) -> DataFrame:
    manifest = commit.manifest
    return df.withColumns(
        {"commit_no": F.lit(manifest.commit_no), "commit_name": F.lit(manifest.name)}
    )


def _with_new_ids(df: DataFrame, max_id: int) -> DataFrame:
    """Assign each row a unique `history_id` greater than `max_id`, without a shuffle.

    IDs are interleaved by partition, so even a retried task cannot collide with another task's IDs.
    """
    partition_id = F.spark_partition_id()
    offset = F.when(partition_id < MAX_TASKS, partition_id).otherwise(
        F.raise_error("too many tasks for one commit")
    )
    row_index = F.monotonically_increasing_id() % MAX_ROWS_PER_TASK
    return df.withColumn("history_id", row_index * MAX_TASKS + offset + (max_id + 1))


def _get_max_id(history: HistorySnapshot) -> int:
    """Return the maximum `history_id` and save it as a high-water mark, so the next scan skips older rows."""
    cached_max_id, cached_commit_no = history.notes.get("highest_id", (0, 0))
    ids_df = history.base.select("history_id").union(
        history.added(cached_commit_no).select("history_id")
    )
    max_id = (
        ids_df.where(F.col("history_id") > cached_max_id)
        .agg(F.max("history_id"))
        .first()[0]
        or cached_max_id
    )
    history.notes["highest_id"] = max_id, history.commit_no
    return max_id
