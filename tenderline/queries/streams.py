"""Queries that run the streaming jobs over all available input."""

from pyspark.sql import DataFrame, SparkSession

from tenderline.operators.history import VERSION_COLUMNS
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.settings import Settings
from tenderline.sources.scratch import scratch_path
from tenderline.sources.tables import Tables, table_path
from tenderline.streaming import landing, monitors
from tenderline.streaming.job import StreamJob, read_stream
from tenderline.streaming.refresh import RefreshJob

BATCH_BYTES = 256 * 2**30


def stream_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh purchases as their changes arrive, and return the versions appended to the history."""
    return _run_stream_to_completion(spark, folder, RefreshJob, settings).select(
        *VERSION_COLUMNS
    )


def stream_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and deduplicate the log, quarantine invalid rows, and count ingested and quarantined rows per day."""
    return _run_stream_to_completion(spark, folder, landing.LogIngestJob)


def stream_field_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log into a table of each activity's current field values, and return that table."""
    return _run_stream_to_completion(spark, folder, landing.FieldValuesJob)


def stream_daily_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the purchases entering each state per day and budget holder."""
    return _run_stream_to_completion(spark, folder, monitors.DailyTransitionsJob)


def stream_approval_times(spark: SparkSession, folder: str) -> DataFrame:
    """Match each request's submission to its decision to track turnaround time."""
    return _run_stream_to_completion(spark, folder, monitors.ApprovalTimesJob)


def stream_stalled_purchases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect gaps of more than 30 days without log activity on unfinished purchases."""
    return _run_stream_to_completion(spark, folder, monitors.SilencesJob, settings)


def stream_slip_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each version of a notice or execution forecast that falls behind its plan."""
    return _run_stream_to_completion(spark, folder, monitors.SlipAlertsJob)


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    job: type[StreamJob],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    path = table_path(folder, job.source)
    stream = read_stream(spark, path, job.source, maxBytesPerTrigger=BATCH_BYTES)
    tables = Tables.from_parquet(spark, folder).validate(job.source)
    return job(tables, scratch_path(spark, "stream"), settings).catch_up(stream)
