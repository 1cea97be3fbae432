"""Streaming jobs that update all their tables atomically, in one commit per micro-batch.

Readers never see a batch's source records without its derived results, can finish queries during
compaction, and can read changes incrementally from the last commit they processed.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import pick_one
from tenderline.settings import Settings
from tenderline.sources.commits import CommitLog, PendingCommit, Part, Snapshot, Table
from tenderline.sources.folders import HadoopFolder
from tenderline.sources.sinks import BATCH_PREFIX, COMPACTION_THRESHOLD
from tenderline.sources.tables import Tables
from tenderline.streaming.job import StreamJob

# The query ID that Spark assigns when it creates a checkpoint and preserves across restarts.
STREAM_ID_PROPERTY = "sql.streaming.queryId"


class TransactionalStreamJob(StreamJob):
    """A streaming job that stores its `TABLES` in a `CommitLog` under its folder.

    A batch is identified by its batch ID and its checkpoint's query ID. If the checkpoint is lost, the source
    is replayed from the start and no batch is skipped, so `apply` must tolerate previously processed rows.
    """

    TABLES: Sequence[Table] = ()
    merge_every = COMPACTION_THRESHOLD

    def __init__(self, tables: Tables, folder: str, settings: Settings):
        super().__init__(tables, folder, settings)
        self.log = CommitLog(self.spark, self.folder)
        if any(
            HadoopFolder(self.spark, f"{self.folder}/{table.name}").names(BATCH_PREFIX)
            for table in self.TABLES
        ):
            raise FileExistsError(
                f"{self.folder} has tables without manifests; start on a new folder"
            )

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit: PendingCommit) -> None:
        """Write a micro-batch's changes to the pending commit."""

    @abstractmethod
    def report(self, snapshot: Snapshot) -> DataFrame:
        """Build the job's result from the tables in `snapshot`."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_key = [
            self.spark.sparkContext.getLocalProperty(STREAM_ID_PROPERTY),
            batch_id,
        ]
        with self.log.commit() as commit:
            if commit.manifest.notes.get("batch") == batch_key:
                return
            commit.manifest.notes["batch"] = batch_key
            self.apply(batch_df, commit)
            for table in self.TABLES:
                commit.merge(table, self.merge_every)

    def result(self) -> DataFrame:
        return self.report(self.log.latest())


def make_keyed_table(
    name: str,
    columns: Mapping[str, str],
    keys: Sequence[str],
    rank: Sequence[str] = (),
    is_searched: bool = False,
) -> Table:
    """Define a table deduplicated on `keys`, keeping the highest `rank` and breaking ties by latest commit.

    Each batch writes only its own rows. Set `is_searched` to sort them on write for lookups by the first key.
    """
    deduplicate = partial(pick_one, keys=keys, rank=[*rank, "commit_no"])
    return Table(
        name, keys[0], {**columns, "commit_no": "int"}, is_searched, deduplicate
    )


def upsert(commit: PendingCommit, table: Table, df: DataFrame) -> Part:
    """Upsert `df` into a table defined by `make_keyed_table`. Keys must be unique within `df`."""
    return commit.add(
        table, df.withColumn("commit_no", F.lit(commit.manifest.commit_no))
    )


def get_current_rows(
    snapshot: Snapshot, table: Table, keys: KeySet | None = None, since: int = 0
) -> DataFrame:
    """Return a keyed table's current rows written after commit `since`, optionally filtered by `keys`."""
    df = snapshot.read(table, keys=keys)
    current_df = table.combine(df) if len(snapshot.parts(table)) > 1 else df
    return (
        current_df.where(F.col("commit_no") > since)
        .select(*table.columns)
        .drop("commit_no")
    )


def append_and_get_affected_rows(
    commit: PendingCommit, table: Table, df: DataFrame
) -> DataFrame:
    """Upsert `df` into `table` and return all current rows that match `df` on the first key column."""
    new_part = upsert(commit, table, df.distinct())
    if commit.parts(table) == [new_part]:
        return get_current_rows(commit, table)
    return get_current_rows(
        commit, table, KeySet(commit.read(table, [new_part]).select(table.key))
    )
