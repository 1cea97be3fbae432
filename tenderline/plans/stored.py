"""Expose a purchase's stored timeline as a map column that the rules can read alongside the evidence."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import holds, is_in, named
from tenderline.operators.history import (
    MILESTONE_KEY,
    VALUES,
    current_row_agg,
    filter_by_cards,
)
from tenderline.operators.relational import join_summaries
from tenderline.vocabulary import FACT, FORECAST, PLAN


def join_stored_cards(
    purchases: DataFrame,
    history: DataFrame,
    cards: Collection[int],
    include_rows: bool = False,
) -> DataFrame:
    """Add the `stored` map column, with an entry for each of `cards` that has a row in the history.

    Each entry contains the card's current `fact` and `forecast` dates. With `include_rows`, it also
    contains the full rows that `get_stored_row` reads.
    """
    if not cards:
        return purchases
    value_columns = VALUES if include_rows else ["estimated_date"]
    rows = (
        current_row_agg(F.col("date_type") == date_type, value_columns)
        for date_type in (PLAN, FORECAST, FACT)
    )
    timelines = (
        filter_by_cards(history, *sorted(cards))
        .groupBy(*MILESTONE_KEY)
        .agg(build_stored_entry(*rows, include_rows).alias("entry"))
        # There is now at most one row per purchase and card, so partial aggregation before this shuffle gains nothing.
        .repartition("purchase_id")
        .groupBy("purchase_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("card_id", "entry"))).alias(
                "stored"
            )
        )
    )
    return join_summaries(purchases, "purchase_id", timelines)


def build_stored_entry(
    plan: Column, forecast: Column, fact: Column, include_rows: bool = True
) -> Column:
    """Build a card's `stored` entry from its current `plan`, `forecast` and `fact` rows."""
    dates = named(fact=fact.estimated_date, forecast=forecast.estimated_date)
    return (
        F.struct(*dates, F.array(plan, forecast, fact).alias("rows"))
        if include_rows
        else F.struct(dates)
    )


def get_stored_card(card_id: Column | int) -> Column:
    """Return a card's `stored` entry, or null if the history has no row for it."""
    return F.col("stored")[card_id]


def get_stored_row(card_id: Column, date_type: Column) -> Column:
    """Return the current history row for a card and date type, or null if there is none."""
    return F.get(get_stored_card(card_id)["rows"], date_type - PLAN)


def has_stored_card(cards: Collection[int]) -> Column:
    """Check whether the history has a row for any of `cards`. The result is never null."""
    return holds(F.exists(F.map_keys("stored"), lambda card_id: is_in(card_id, cards)))
