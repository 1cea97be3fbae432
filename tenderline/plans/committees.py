"""Ingest committee dates from an external system and propagate them to downstream cards."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.operators.history import SERIES_KEY, filter_by_cards
from tenderline.operators.skew import is_small
from tenderline.plans.extracts import Extracts
from tenderline.plans.refresh import RunResult, refresh
from tenderline.plans.upkeep import write_versions
from tenderline.settings import Settings
from tenderline.sources.history_store import HISTORY_COLUMNS, HistoryStore
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables
from tenderline.vocabulary import COMMITTEE_CARDS

DATES_PREFIX = "committee-dates-"
REFRESH_PREFIX = "committee-refresh-"


def deliver_committee_dates(
    tables: Tables,
    settings: Settings,
    store: HistoryStore,
    delivery: str,
    dates: DataFrame,
    extracts: Extracts | None = None,
) -> RunResult:
    """Append any new `dates` to `store` and refresh the affected purchases.

    `dates` uses the history schema. Rows for cards 17 and 18 with a non-null purchase and date type
    are applied in `created_at`, `history_id` order, and the store assigns their ids.

    `delivery` is an idempotency key, so repeating a call appends nothing. Any delivery that was
    interrupted before its refresh is completed first.

    Returns:
        The status of each refreshed purchase, with the dates and all resulting versions in `appended`.
    """
    valid_dates = filter_by_cards(dates, *COMMITTEE_CARDS).dropna(subset=SERIES_KEY)
    committed_deliveries = [
        commit.removeprefix(DATES_PREFIX) for commit in store.commits(DATES_PREFIX)
    ]
    if delivery not in committed_deliveries and not is_small(valid_dates):
        valid_dates = _materialize_dates(valid_dates)

    def process_delivery(delivery_id: str) -> RunResult:
        """Write a delivery's dates, or read them back if already committed, then run its refresh."""
        versions = write_versions(
            store, DATES_PREFIX + delivery_id, valid_dates, keep_ids=False
        )
        refresh_result = refresh(
            tables, settings, store, REFRESH_PREFIX + delivery_id, versions, extracts
        )
        return replace(
            refresh_result, appended=versions.unionByName(refresh_result.appended)
        )

    refresh_commits = set(store.commits(REFRESH_PREFIX))
    for delivery_id in committed_deliveries:
        if REFRESH_PREFIX + delivery_id not in refresh_commits:
            process_delivery(delivery_id)
    return process_delivery(delivery)


def _materialize_dates(dates: DataFrame) -> DataFrame:
    """Materialize `dates`, since writing scans them three times and they may be a small subset of a large table.

    The card filter is reapplied so that Spark pushes it down to the history side of the join.
    """
    cast_columns = [
        F.col(name).cast(dtype)
        for name, dtype in HISTORY_COLUMNS.items()
        if name in dates.columns
    ]
    return filter_by_cards(
        materialize(dates.select(cast_columns), "dates"), *COMMITTEE_CARDS
    )
