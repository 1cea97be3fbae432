"""Queries that read and maintain the versioned forecast history."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import holds
from tenderline.functions.dates import to_timestamp_ntz
from tenderline.operators.history import (
    SERIES_KEY,
    VERSION_COLUMNS,
    get_estimates_as_of,
    has_milestone_key,
    get_latest_estimates,
    build_named_timeline,
)
from tenderline.plans.extracts import Extracts
from tenderline.plans.retraction import retract
from tenderline.plans.upkeep import (
    compact_history,
    insert_markers,
    read_effective_history,
    write_versions,
)
from tenderline.queries.defaults import (
    DEFAULT_SETTINGS,
    open_history,
    get_quarter_starts,
    create_scratch_history,
)
from tenderline.settings import Settings
from tenderline.sources.history_store import HistoryStore
from tenderline.sources.scratch import scratch_path
from tenderline.sources.tables import Tables


def current_timeline(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Return the current stored timeline of each purchase, with card names and tabs."""
    tables = Tables.from_parquet(spark, folder)
    return build_named_timeline(_read_stored_history(tables, store_path), tables.codes)


def last_estimate(
    spark: SparkSession, folder: str, store_path: str | None = None
) -> DataFrame:
    """Return the base date for downstream milestones: each card's latest actual, else its latest forecast."""
    return get_latest_estimates(
        _read_stored_history(Tables.from_parquet(spark, folder), store_path)
    )


def timeline_snapshots(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every timeline as of the start of each quarter of the current and previous year."""
    history = Tables.from_parquet(spark, folder).forecast_history
    return get_estimates_as_of(history, get_quarter_starts(settings.today))


def history_append(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replay this quarter's writes onto the earlier history, and return those that changed it."""
    history = (
        Tables.from_parquet(spark, folder).validate("forecast_history").forecast_history
    )
    valid_df = history.dropna(subset=SERIES_KEY)
    is_recent = holds(
        F.col("created_at") >= to_timestamp_ntz(get_quarter_starts(settings.today)[-1])
    )
    store = HistoryStore(spark, scratch_path(spark, "history"))
    store.append("earlier", lambda _: valid_df.where(~is_recent))
    appended_df = write_versions(store, "recent", valid_df.where(is_recent))
    return appended_df.select("history_id", *VERSION_COLUMNS)


def history_change_feed(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """Commit earlier years in one batch and the current year month by month, then return the change feed."""
    history = (
        Tables.from_parquet(spark, folder).validate("forecast_history").forecast_history
    )
    year = settings.today.year
    created_at = F.col("created_at")
    lower_bounds = [
        created_at >= to_timestamp_ntz(date(year, month, 1))
        for month in range(1, settings.today.month + 1)
    ]
    month_filters = [
        bound & ~next_bound for bound, next_bound in pairwise(lower_bounds)
    ]
    period_filters = [
        created_at.isNull() | ~lower_bounds[0],
        *month_filters,
        lower_bounds[-1],
    ]
    store = HistoryStore(spark, store_path or scratch_path(spark, "history"))
    for month, period_filter in enumerate(period_filters):
        batch_df = history.where(has_milestone_key() & period_filter)
        store.append(
            f"{year}-{month:02d}" if month else f"before-{year}", lambda _: batch_df
        )
        store.update_current()
    return store.snapshot().changes()


def history_retraction(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """Retract stored dates that the evidence no longer supports, and recompute their dependents."""
    tables = Tables.from_parquet(spark, folder).validate()
    store = open_history(tables, store_path)
    extracts = Extracts.of(store) if store_path else None
    return retract(
        tables, settings, store, f"retraction-{settings.today}", extracts
    ).explained


def marker_cards(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Insert each purchase's missing information cards into a copy of the history."""
    tables = Tables.from_parquet(spark, folder).validate(
        "purchase", "forecast_history", "code_list"
    )
    inserted_df = insert_markers(
        tables, settings, create_scratch_history(tables), "markers"
    )
    return inserted_df.select("purchase_id", "card_id", "version_no")


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the history as a new table without unchanged or duplicate versions."""
    history = (
        Tables.from_parquet(spark, folder).validate("forecast_history").forecast_history
    )
    return compact_history(history, scratch_path(spark, "compacted")).drop("created_at")


def _read_stored_history(tables: Tables, store_path: str | None) -> DataFrame:
    """Return the history table or, given a persistent store, the current rows across the table and the store."""
    return (
        read_effective_history(tables, open_history(tables, store_path))
        if store_path
        else tables.forecast_history
    )
