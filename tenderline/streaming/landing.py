"""Ingest the activity log stream into clean tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.text import normalize_text
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import pick_one
from tenderline.operators.skew import is_small
from tenderline.sources.commits import PendingCommit, Snapshot, Table
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.schemas import SCHEMAS, TIMESTAMP
from tenderline.streaming.committing import (
    TransactionalStreamJob,
    make_keyed_table,
    get_current_rows,
    upsert,
)

LANDED_COLUMNS = SCHEMAS["activity_log"] | {"log_date": "date"}
FIELD_COLUMNS = {
    "activity_id": "bigint",
    "field_name": "string",
    "current_value": "string",
    "log_id": "bigint",
    "account": "string",
    "logged_at": TIMESTAMP,
}


class LogIngestJob(TransactionalStreamJob):
    """Ingests each log row once, partitioned by date, into `accepted` or into `quarantine` with a reason.

    Duplicates can arrive arbitrarily far apart, so rows are deduplicated against the output tables
    rather than a state store that would have to retain every id. A duplicate has the same date as
    its original, which limits the lookup to the dates in the batch.
    """

    ACCEPTED = Table("accepted", "log_date", LANDED_COLUMNS, is_divided=True)
    QUARANTINE = Table(
        "quarantine",
        "log_date",
        LANDED_COLUMNS | {"outcome": "string"},
        is_divided=True,
    )
    TABLES = ACCEPTED, QUARANTINE

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("log_date", F.to_date("logged_at"))

    def apply(self, batch_df: DataFrame, commit: PendingCommit) -> None:
        validated_df = self._with_outcomes(batch_df)
        existing_ids = self._landed_ids(batch_df, commit)

        def append_new_rows(table: Table, df: DataFrame) -> None:
            """Append rows not yet ingested. The deduplication and anti join share one shuffle on `log_id`."""
            commit.add(
                table,
                df.dropDuplicates(["log_id"]).join(existing_ids, "log_id", "left_anti"),
            )

        run_concurrently(
            self.spark,
            lambda: append_new_rows(
                self.ACCEPTED, validated_df.where("outcome IS NULL")
            ),
            lambda: append_new_rows(
                self.QUARANTINE, validated_df.where("outcome IS NOT NULL")
            ),
        )

    def report(self, snapshot: Snapshot) -> DataFrame:
        """Count the ingested rows per day and outcome."""
        return (
            self.landed(snapshot)
            .groupBy("log_date", "outcome")
            .agg(F.count("*").alias("log_rows"))
        )

    def landed(self, snapshot: Snapshot) -> DataFrame:
        """Return the union of accepted and quarantined rows, with their `outcome`."""
        accepted_df = snapshot.read(self.ACCEPTED).withColumn(
            "outcome", F.lit("accepted")
        )
        return accepted_df.unionByName(snapshot.read(self.QUARANTINE))

    def _landed_ids(self, batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        existing_df = self.landed(snapshot)
        if not is_small(existing_df):
            same_date_df = KeySet(batch_df.select("log_date")).restrict(
                existing_df, "log_date"
            )
            candidates_df = same_date_df.unionByName(
                existing_df.where("log_date IS NULL")
            )
            existing_df = KeySet(batch_df.select("log_id")).seek(
                candidates_df, "log_id"
            )
        return existing_df.select("log_id")

    def _with_outcomes(self, batch_df: DataFrame) -> DataFrame:
        activity_ids = KeySet(batch_df.select("activity_id"))
        known_ids = activity_ids.seek(
            self.tables.reopened().activity, "activity_id"
        ).select("activity_id")
        unknown_ids = KeySet(
            activity_ids.keys.join(known_ids.toDF("key"), "key", "left_anti")
        )
        outcome = (
            F.when(F.isnull("activity_id"), "no_activity_id")
            .when(F.isnull("logged_at"), "no_time")
            .when(F.isnull("field_name") | (F.rtrim("field_name") == ""), "no_field")
            .when(F.col("is_unknown"), "unknown_activity")
        )
        flagged_df = unknown_ids.mark(batch_df, "activity_id", "is_unknown")
        return flagged_df.select(*LANDED_COLUMNS, outcome.alias("outcome"))


class FieldValuesJob(TransactionalStreamJob):
    """Maintains the current value of every field of every activity.

    Changes are ranked by event time rather than arrival order, so a late row never overwrites a
    newer value and the job needs no state beyond the table.
    """

    KEYS = ("activity_id", "field_name")
    RANK = ("logged_at", "log_id")
    VALUES = make_keyed_table("field_values", FIELD_COLUMNS, KEYS, RANK)
    TABLES = (VALUES,)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes = stream_df.withColumns(
            {
                "field_name": normalize_text("field_name"),
                "current_value": F.col("new_value"),
            }
        )
        return changes.dropna(subset=self.KEYS).select(*FIELD_COLUMNS)

    def apply(self, batch_df: DataFrame, commit: PendingCommit) -> None:
        upsert(commit, self.VALUES, pick_one(batch_df, self.KEYS, self.RANK))

    def report(self, snapshot: Snapshot) -> DataFrame:
        return get_current_rows(snapshot, self.VALUES)
