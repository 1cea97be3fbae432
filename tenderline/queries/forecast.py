"""End-to-end forecast queries.

Queries that write use either an application-scoped copy of the history or the persistent store at `store_path`.
Writes to the persistent store are idempotent per day: a repeated call returns the rows appended by the first.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import all_of, holds, is_in
from tenderline.functions.dates import to_timestamp_ntz
from tenderline.operators.changes import ids_changed_since
from tenderline.operators.history import SERIES_KEY, VERSION_COLUMNS
from tenderline.operators.skew import salted_lookup_join
from tenderline.plans import worklists
from tenderline.plans.committees import deliver_committee_dates
from tenderline.plans.critical_path import build_critical_paths
from tenderline.plans.evidence import materialize_evidence
from tenderline.plans.refresh import ForecastError, refresh, refresh_codes, refresh_days
from tenderline.plans.replay import replay
from tenderline.plans.slack import slack
from tenderline.plans.timeline import evaluate_eligibility, statuses, timeline
from tenderline.plans.what_if import compute_days_off_impact
from tenderline.queries.defaults import (
    RECENT_WINDOW,
    DEFAULT_SETTINGS,
    open_extracts,
    open_history,
    get_quarter_starts,
    create_scratch_history,
)
from tenderline.settings import Settings
from tenderline.sources.history_store import HistoryStore
from tenderline.sources.scratch import scratch_path
from tenderline.sources.tables import Tables
from tenderline.vocabulary import COMMITTEE_CARDS

DEFAULT_DAYS_OFF = tuple(date(2021, 5, 31) + timedelta(offset) for offset in range(5))


def eligibility(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return whether each purchase is eligible for a forecast, or which of the five checks it fails."""
    return evaluate_eligibility(Tables.from_parquet(spark, folder), settings)


def forecast_timeline(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the plan, forecast and fact dates of all milestones for every purchase."""
    return timeline(Tables.from_parquet(spark, folder), settings)


def forecast_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the run status of each purchase: completed, ineligible, or failed at a card."""
    return statuses(Tables.from_parquet(spark, folder), settings)


def forecast_refresh(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """Refresh every purchase in a copy of the history and return the appended versions."""
    tables = Tables.from_parquet(spark, folder).validate()
    store = open_history(tables, store_path)
    extracts = Extracts.of(store) if store_path else None
    result = refresh(
        tables, settings, store, settings.today.isoformat(), extracts=extracts
    )
    return result.appended.select(*VERSION_COLUMNS)


def forecast_incremental(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """Refresh only the recently changed purchases and return the appended versions."""
    tables = Tables.from_parquet(spark, folder).validate()
    store = open_history(tables, store_path)
    extracts = open_extracts(spark, folder, store_path)
    get_changed_ids = partial(
        ids_changed_since, dated=tables, since=settings.today - RECENT_WINDOW
    )
    result = refresh(
        tables,
        settings,
        store,
        f"recent-changes-{settings.today}",
        get_changed_ids,
        extracts,
    )
    return result.appended.select(*VERSION_COLUMNS)


def forecast_by_code(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    store_path: str | None = None,
) -> DataFrame:
    """Refresh by the codes of all recently logged activities, returning a status per code instead of raising."""
    tables = Tables.from_parquet(spark, folder).validate()
    store = open_history(tables, store_path)
    extracts = open_extracts(spark, folder, store_path)
    recent_events = tables.activity_log.where(
        F.col("logged_at") >= to_timestamp_ntz(settings.today - RECENT_WINDOW)
    )
    codes = tables.activity.join(
        recent_events.select("activity_id").distinct(), "activity_id", "left_semi"
    )
    result = refresh_codes(
        tables, settings, store, f"recent-codes-{settings.today}", codes, extracts
    )
    return result.status.select(
        "code",
        "purchase_id",
        "status",
        "card_id",
        "error",
        "return_code",
        "rows_appended",
        "message",
    )


def forecast_strict(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh every purchase with `raise_on_error` and return a one-row summary of any `ForecastError`."""
    tables = Tables.from_parquet(spark, folder).validate()
    store = create_scratch_history(tables)
    try:
        refresh(tables, settings, store, settings.today.isoformat()).raise_on_error()
        failures, purchase_id, card_id, error, message = 0, None, None, None, None
    except ForecastError as exc:
        failures, purchase_id, card_id = exc.failures, exc.purchase_id, exc.card_id
        error, message = exc.error, str(exc)
    return (
        store.snapshot()
        .added()
        .agg(
            F.lit(failures > 0).alias("raised"),
            F.lit(failures).cast("bigint").alias("failures"),
            F.lit(purchase_id).cast("bigint").alias("purchase_id"),
            F.lit(card_id).cast("int").alias("card_id"),
            F.lit(error).cast("string").alias("error"),
            F.count("*").alias("rows_appended"),
            F.lit(message).cast("string").alias("message"),
        )
    )


def forecast_daily_reruns(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    further_days: int = 2,
) -> DataFrame:
    """Refresh for today and the next `further_days` weekdays, each run reading the previous run's history."""
    tables = Tables.from_parquet(spark, folder).validate()
    run_dates = [settings.today, *_get_weekdays_after(settings.today, further_days)]
    appended = refresh_days(tables, settings, create_scratch_history(tables), run_dates)
    return appended.select("run_date", *VERSION_COLUMNS)


def committee_refresh(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load this quarter's committee dates into a history refreshed without them and return the appended versions.

    `old_error` and `new_error` are the purchase's error before and after the load.
    """
    tables = Tables.from_parquet(spark, folder).validate()
    is_recent = F.col("created_at") >= to_timestamp_ntz(
        get_quarter_starts(settings.today)[-1]
    )
    is_delivery = holds(
        is_recent
        & is_in("card_id", COMMITTEE_CARDS)
        & all_of(map(F.isnotnull, SERIES_KEY))
    )
    history = tables.forecast_history
    store = HistoryStore(
        spark, scratch_path(spark, "history"), history.where(~is_delivery)
    )
    materialized_tables = materialize_evidence(tables, settings)
    before = refresh(materialized_tables, settings, store, "before-delivery")
    after = deliver_committee_dates(
        materialized_tables, settings, store, "this-quarter", history.where(is_delivery)
    )
    errors = after.status.selectExpr("purchase_id", "error AS new_error").join(
        before.status.selectExpr("purchase_id", "error AS old_error"), "purchase_id"
    )
    enriched_versions = salted_lookup_join(
        after.appended, errors, "purchase_id", "left", row_id="history_id"
    )
    return enriched_versions.select(*VERSION_COLUMNS, "old_error", "new_error")


def forecast_replay(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    days: Iterable[date] | None = None,
) -> DataFrame:
    """Recompute the timelines as of earlier `days`, which default to the start of each quarter."""
    tables = Tables.from_parquet(spark, folder).validate()
    days = get_quarter_starts(settings.today) if days is None else days
    return replay(tables, settings, days, scratch_path(spark, "replays"))


def calendar_change_impact(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    days_off: tuple[date, ...] = DEFAULT_DAYS_OFF,
) -> DataFrame:
    """Return the milestones whose dates change if `days_off` become non-working days at short notice."""
    return compute_days_off_impact(
        Tables.from_parquet(spark, folder), settings, days_off
    )


def critical_path(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each purchase's final forecast back to the evidence or overdue step that determines it."""
    return build_critical_paths(Tables.from_parquet(spark, folder), settings)


def milestone_slack(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest date on which each open milestone can finish without making its purchase's notice late."""
    return slack(Tables.from_parquet(spark, folder), settings)


def forecast_blockers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank missing-data errors, grouped by budget holder, by the count and total amount of blocked purchases."""
    return worklists.summarize_blockers(Tables.from_parquet(spark, folder), settings)


def next_milestone(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each unfinished purchase's progress, its next milestone and due date, and any blocker."""
    return worklists.find_next_milestones(Tables.from_parquet(spark, folder), settings)


def stale_milestones(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the stored dates that the evidence no longer supports but that forecasts still depend on."""
    return worklists.find_stale_dates(Tables.from_parquet(spark, folder), settings)


def bypassed_approvals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the approvals that were missing or late when a purchase was published or signed."""
    return worklists.find_bypassed_approvals(
        Tables.from_parquet(spark, folder), settings
    )


def _get_weekdays_after(day: date, count: int) -> list[date]:
    candidates = (day + timedelta(offset) for offset in range(1, 2 * count + 3))
    return [candidate for candidate in candidates if candidate.weekday() < 5][:count]
