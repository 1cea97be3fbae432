"""Keep the milestone history current as changes arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.operators.changes import touched_by
from tenderline.plans.corrections import reconcile
from tenderline.plans.extracts import Extracts
from tenderline.plans.refresh import refresh
from tenderline.settings import Settings
from tenderline.sources.history_store import HistoryStore
from tenderline.sources.sinks import COMPACTION_THRESHOLD, format_batch_name
from tenderline.sources.tables import Tables
from tenderline.streaming.job import StreamJob

RUN_PREFIX = "stream-"


class RefreshJob(StreamJob):
    """Refreshes the purchases affected by incoming log rows in the `HistoryStore` at `folder`.

    A log row is only a change notification: the rules read the full tables as of the start of its batch,
    so they also reflect corrected or deleted files. A late or duplicate row triggers another
    refresh, which appends nothing if nothing has changed. Each batch is one commit to the store.
    """

    merge_every = COMPACTION_THRESHOLD

    def __init__(self, tables: Tables, folder: str, settings: Settings):
        super().__init__(tables, folder, settings)
        self.store = HistoryStore(self.spark, self.folder, merge_every=self.merge_every)
        self.extracts = Extracts.of(self.store)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where("activity_id IS NOT NULL").select("activity_id")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        tables = self.tables.reopened()
        store = self.store.beside(tables.forecast_history)
        self.run(tables, store, RUN_PREFIX + format_batch_name(batch_id), batch_df)

    def run(
        self, tables: Tables, store: HistoryStore, run_id: str, batch_df: DataFrame
    ) -> None:
        """Refresh the purchases affected by `batch_df` and commit the result."""
        get_affected = partial(touched_by, log=batch_df)
        refresh(
            tables, self.settings.current(), store, run_id, get_affected, self.extracts
        )

    def result(self) -> DataFrame:
        """Return the history rows appended by the stream."""
        return (
            self.store.snapshot()
            .added()
            .where(F.col("commit_name").startswith(RUN_PREFIX))
        )


class ReconcileJob(RefreshJob):
    """Reconciles the history to match a full refresh after each batch, whichever purchases the batch refers to.

    Corrections and unlogged changes are therefore picked up by the next batch, and the
    first batch of each day updates all overdue forecasts.
    """

    def run(
        self, tables: Tables, store: HistoryStore, run_id: str, batch_df: DataFrame
    ) -> None:
        reconcile(tables, self.settings.current(), store, run_id, self.extracts)
