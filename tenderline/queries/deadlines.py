"""Queries that compute due dates using the working-day calendar."""

from pyspark.sql import DataFrame, SparkSession

from tenderline.operators import deadlines
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.settings import Settings
from tenderline.sources.tables import Tables


def add_workdays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the due date for each transition into a workflow state that has a time limit."""
    tables = Tables.from_parquet(spark, folder)
    return deadlines.compute_state_due_dates(tables.activity_log, tables.calendar)


def add_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the end date of each signed contract from its duration in working or calendar days."""
    tables = Tables.from_parquet(spark, folder)
    return deadlines.compute_contract_end_dates(tables.purchase, tables.calendar)


def next_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each exported lot's next working day, weekly review date and semi-monthly publication date."""
    tables = Tables.from_parquet(spark, folder)
    return deadlines.compute_lot_slots(tables.lot_export, tables.calendar)


def reschedule_overdue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return pending reviews and their decision dates, with overdue deadlines rescheduled to after today."""
    tables = Tables.from_parquet(spark, folder)
    return deadlines.reschedule_reviews(
        tables.request_reviewer, tables.calendar, settings.today
    )
