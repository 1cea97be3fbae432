"""Maintenance jobs that run on the stored history between refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.dates import to_timestamp_ntz
from tenderline.operators.history import (
    deduplicate_versions,
    has_milestone_key,
    build_new_versions,
)
from tenderline.operators.key_sets import KeySet
from tenderline.plans.extracts import Extracts
from tenderline.plans.timeline import build_card_rows
from tenderline.settings import Settings
from tenderline.sources.history_store import HistorySnapshot, HistoryStore
from tenderline.sources.tables import Tables
from tenderline.vocabulary import MARKER_CARDS


def read_effective_history(
    tables: Tables,
    store: HistoryStore,
    purchase_ids: KeySet | None = None,
    as_of: int | None = None,
) -> DataFrame:
    """Read a much smaller subset of the history in `store` that yields the same timelines and estimates.

    The subset consists of the current rows in the store and its extracts. This is read-only, so it is safe
    to call while a job is running.
    """
    snapshot = store.snapshot(as_of)
    base = Extracts.of(store).stored(
        tables.replace(forecast_history=snapshot.base), purchase_ids
    )
    return snapshot.contenders(purchase_ids, base)


def write_versions(
    store: HistoryStore, batch_id: str, updates: DataFrame, keep_ids: bool = True
) -> DataFrame:
    """Append dated rows from an external system and return those that were new.

    `updates` must have the history schema. If `keep_ids` is false, the store assigns unused IDs.
    The write is idempotent: retrying a `batch_id` appends nothing.
    """

    def build_rows_to_append(snapshot: HistorySnapshot) -> DataFrame:
        versions = build_new_versions(snapshot.contenders_for(updates), updates)
        return versions if keep_ids else versions.drop("history_id")

    return store.append(batch_id, build_rows_to_append)


def insert_markers(
    tables: Tables, settings: Settings, store: HistoryStore, batch_id: str
) -> DataFrame:
    """Insert the missing informational marker cards for all purchases and return the inserted rows."""

    def build_missing_markers(snapshot: HistorySnapshot) -> DataFrame:
        markers = build_card_rows(
            tables.replace(forecast_history=snapshot.contenders()),
            settings,
            MARKER_CARDS,
        )
        return markers.withColumns(
            {"version_no": F.lit(1), "created_at": to_timestamp_ntz(settings.today)}
        )

    return store.append(batch_id, build_missing_markers)


def compact_history(
    history: DataFrame, path: str, base: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the versions in `history`, write them to a new store at `path`, and return the result.

    Rows missing a purchase or card ID are quarantined in the new store as `set_aside`. The source history
    is never modified, so an interrupted job leaves it intact and can be completed by rerunning.

    Args:
        base: The subset of `history` that external systems keep appending to, with increasing IDs.
            Defaults to all of `history`. The new store reads only the rows appended to it from now on.
    """
    store = HistoryStore(history.sparkSession, path)
    return store.absorb(
        deduplicate_versions(history),
        history.where(~has_milestone_key()),
        base or history,
    )
