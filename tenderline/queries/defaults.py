"""Default settings and storage for the built-in queries."""

from datetime import date, timedelta
from functools import cache
from uuid import uuid4

from pyspark.sql import SparkSession

from tenderline.plans.extracts import Extracts
from tenderline.settings import Settings
from tenderline.sources.history_store import HistoryStore
from tenderline.sources.scratch import get_application_folder, scratch_path
from tenderline.sources.tables import Tables

DEFAULT_SETTINGS = Settings(
    today=date(2021, 5, 21),
    link_prefix="https://forms.example/",
    chair_accounts=("ORG\\chair",),
    planner_accounts=tuple(f"ORG\\planner{number}" for number in range(1, 6)),
)

# Lookback window for detecting recent changes.
RECENT_WINDOW = timedelta(days=7)


def create_scratch_history(tables: Tables) -> HistoryStore:
    """Create a writable copy of the stored history, scoped to the lifetime of the application."""
    return HistoryStore(
        tables.spark, scratch_path(tables.spark, "history"), tables.forecast_history
    )


def open_history(tables: Tables, store_path: str | None) -> HistoryStore:
    """Open the persistent history at `store_path`, or use `create_scratch_history` if no path is given."""
    if store_path is None:
        return create_scratch_history(tables)
    return HistoryStore(tables.spark, store_path, tables.forecast_history)


def open_extracts(spark: SparkSession, folder: str, store_path: str | None) -> Extracts:
    """Open the extracts of the history at `store_path` if given, else the application-scoped ones for `folder`."""
    if store_path is None:
        return _get_application_extracts(spark, folder)
    return Extracts.of(HistoryStore(spark, store_path))


def get_quarter_starts(today: date) -> list[date]:
    """Return the first day of each quarter from the start of the previous year through `today`."""
    starts = (
        date(year, month, 1)
        for year in (today.year - 1, today.year)
        for month in (1, 4, 7, 10)
    )
    return [start for start in starts if start <= today]


@cache
def _get_application_extracts(spark: SparkSession, folder: str) -> Extracts:
    return Extracts(spark, f"{get_application_folder(spark)}/extracts-{uuid4().hex}")
