"""Retract stored dates that the evidence no longer supports, and recompute the dependent forecasts.

A refresh never retracts rows, so a card that no longer applies still affects downstream cards, and a stored
actual date overrides new forecasts even after its evidence is removed. This job appends rows to correct both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import constant_array, named, typed_null, zero_if_null
from tenderline.operators.history import VALUES
from tenderline.plans.extracts import Extracts
from tenderline.plans.refresh import (
    RunResult,
    resolve_inputs,
    refreshed,
    run_once,
    load_stored_cases,
)
from tenderline.plans.rules import RULES
from tenderline.plans.stored import build_stored_entry, get_stored_row
from tenderline.plans.timeline import index_by_card, entries
from tenderline.settings import Settings
from tenderline.sources.history_store import (
    HISTORY_COLUMNS,
    HistorySnapshot,
    HistoryStore,
)
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables
from tenderline.vocabulary import (
    COMMITTEE_CARDS,
    FACT,
    FORECAST,
    MARKER_CARDS,
    PLAN,
    Card,
    Reason,
    Status,
)

RETRACTABLE_CARDS = [
    card for card in Card if card in RULES and card not in MARKER_CARDS
]
DATE_TYPES = (PLAN, FORECAST, FACT)


def retract(
    tables: Tables,
    settings: Settings,
    store: HistoryStore,
    run_id: str,
    extracts: Extracts | None = None,
) -> RunResult:
    """Append a tombstone version for each unsupported date in `store`, and refresh the affected purchases.

    Stored dates are compared with a clean run, which reads only the committee dates from the history. For
    eligible purchases, the cards before that run's first error are checked. All dates of a card it omits are
    retracted as 'not_applicable'. An actual date for which it has only a forecast is retracted as 'evidence_gone'.

    The retractions and the resulting updates are committed atomically. If the job stops between the two,
    neither is visible and the next call applies both. Subsequent runs produce the same dates as the clean run.

    Returns:
        The status of each repaired purchase. `explained` contains the rows with their `reason` and `old_date`.
    """

    def compute_updates(history: HistorySnapshot) -> DataFrame:
        inputs = resolve_inputs(tables, settings, history, extracts)
        run_entries = entries(inputs, settings)
        checked_df = _add_retractions(
            load_stored_cases(inputs, settings, history), run_entries
        )
        affected_df = materialize(
            checked_df.where(F.size("withdrawals") > 0), "withdrawals"
        )
        return refreshed(
            affected_df.withColumn("stored", _apply_retractions()),
            run_entries,
            F.col("withdrawals"),
        )

    return run_once(store, run_id, compute_updates)


def _add_retractions(purchases: DataFrame, run_entries: Column) -> DataFrame:
    """Add the `withdrawals` array of tombstones. Using `explode` ensures the rules run once per purchase."""
    committee_entries = F.map_filter(
        "stored", lambda card_id, _: card_id.isin(*COMMITTEE_CARDS)
    )
    return (
        purchases.where((F.col("gate") == Status.ELIGIBLE) & F.isnotnull("stored"))
        .withColumns({"all_stored": F.col("stored"), "stored": committee_entries})
        .withColumn("clean_run", F.explode(F.array(run_entries)))
        .withColumns(
            {
                "stored": F.col("all_stored"),
                "clean_dates": index_by_card(F.col("clean_run")),
            }
        )
        .withColumn("withdrawals", F.explode(F.array(_build_retractions())))
        .drop("all_stored", "clean_run", "clean_dates")
    )


def _build_retractions() -> Column:
    cards = constant_array(RETRACTABLE_CARDS, "int")
    last_entry = F.try_element_at("clean_run", F.lit(-1))
    cards_before_error = F.slice(
        cards, 1, F.array_position(cards, last_entry.card_id).cast("int") - 1
    )
    null_values = [typed_null(HISTORY_COLUMNS[name]).alias(name) for name in VALUES]

    def build_tombstone(card_id: Column, date_type: int) -> Column:
        old_row = get_stored_row(card_id, F.lit(date_type))
        clean_entry = F.col("clean_dates")[card_id]
        reason = F.when(clean_entry.isNull(), Reason.NOT_APPLICABLE)
        if date_type == FACT:
            reason = reason.when(
                clean_entry.date_type == FORECAST, Reason.EVIDENCE_GONE
            )
        version_no = F.try_add(zero_if_null(old_row.version_no), F.lit(1))
        key_fields = named(
            card_id=card_id, date_type=F.lit(date_type), version_no=version_no
        )
        tombstone = F.struct(
            *key_fields,
            *null_values,
            *named(reason=reason, old_date=old_row.estimated_date)
        )
        return F.when(
            old_row.estimated_date.isNotNull() & reason.isNotNull(), tombstone
        )

    checked_cards = F.when(last_entry.error.isNull(), cards).otherwise(
        cards_before_error
    )
    tombstones = F.transform(
        checked_cards,
        lambda card_id: F.array([build_tombstone(card_id, t) for t in DATE_TYPES]),
    )
    return F.array_compact(F.flatten(tombstones))


def _apply_retractions() -> Column:
    """Return the `stored` map with the tombstones in `withdrawals` applied."""

    def get_updated_row(card_id: Column, entry: Column, date_type: int) -> Column:
        def matches_key(version: Column) -> Column:
            return (version.card_id == card_id) & (version.date_type == date_type)

        old_row = entry["rows"][date_type - PLAN]
        tombstone = F.get(F.filter("withdrawals", matches_key), 0)
        ordering_fields = named(
            version_no=tombstone.version_no, history_id=old_row.history_id
        )
        retracted_row = F.struct(
            *ordering_fields, *(tombstone[name].alias(name) for name in VALUES)
        )
        return F.when(tombstone.isNull(), old_row).otherwise(retracted_row)

    return F.transform_values(
        "stored",
        lambda card_id, entry: build_stored_entry(
            *(get_updated_row(card_id, entry, t) for t in DATE_TYPES)
        ),
    )
