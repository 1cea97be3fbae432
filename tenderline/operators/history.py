"""Query and append to the versioned milestone history.

A series consists of the rows sharing a purchase, card and date type. Its current row is the one with
the highest version (nulls sort lowest), with ties broken by the highest id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.functions.codes import CodeBook
from tenderline.functions.columns import all_of, holds, is_in, named, zero_if_null
from tenderline.functions.dates import to_timestamp_ntz
from tenderline.operators.relational import pick_one
from tenderline.operators.sequences import Sequencer, apply_in_sequence
from tenderline.operators.skew import find_hot_keys, salted_lookup_join
from tenderline.vocabulary import FACT, FORECAST

MILESTONE_KEY = ("purchase_id", "card_id")
SERIES_KEY = (*MILESTONE_KEY, "date_type")
VERSION_ORDER = ("version_no", "history_id")
VALUES = ("estimated_date", "card_url", "indication", "deviation_days")
VERSION_COLUMNS = (*SERIES_KEY, "version_no", *VALUES)
CURRENT_COLUMNS = (*SERIES_KEY, *VERSION_ORDER, *VALUES)


def has_milestone_key() -> Column:
    """Return whether a history row has both a `purchase_id` and a `card_id`; never null."""
    return F.isnotnull("purchase_id") & F.isnotnull("card_id")


def has_same_values(left: Column, right: Column) -> Column:
    """Return whether two row structs are both non-null and have equal `VALUES` fields; never null."""
    comparisons = (left[column].eqNullSafe(right[column]) for column in VALUES)
    return left.isNotNull() & right.isNotNull() & all_of(comparisons)


def filter_by_cards(history: DataFrame, *card_ids: int) -> DataFrame:
    """Return the history rows for `card_ids`."""
    return history.where(is_in("card_id", card_ids))


def filter_by_date_types(history: DataFrame, *date_types: int) -> DataFrame:
    """Return the history rows that have a milestone key and one of `date_types`."""
    return history.where(has_milestone_key() & F.col("date_type").isin(*date_types))


def get_dated_forecasts(history: DataFrame) -> DataFrame:
    """Return all forecast versions with a non-null `estimated_date`."""
    return filter_by_date_types(history, FORECAST).where("estimated_date IS NOT NULL")


def current_rows(history: DataFrame, values: Sequence[str] = VALUES) -> DataFrame:
    """Return the current row of each series, with the columns listed in `values`."""
    versions = history.where(has_milestone_key()).select(
        *SERIES_KEY, *VERSION_ORDER, *values
    )
    return pick_one(versions, SERIES_KEY, VERSION_ORDER)


def current_row_agg(among: Column, values: Sequence[str] = VALUES) -> Column:
    """Build an aggregate that returns the latest version matching the `among` predicate, as a struct."""
    return F.max(F.when(among, F.struct(*VERSION_ORDER, *values)))


def get_current_facts(history: DataFrame) -> DataFrame:
    """Return the `fact_date` of each purchase and card whose current fact has a date."""
    facts = current_rows(filter_by_date_types(history, FACT), ["estimated_date"]).where(
        "estimated_date IS NOT NULL"
    )
    return facts.select(*MILESTONE_KEY, F.col("estimated_date").alias("fact_date"))


def build_named_timeline(
    history: DataFrame, codes: CodeBook, card_state: DataFrame | None = None
) -> DataFrame:
    """Return the current rows of active cards with card name and tab, plus `state_id` if `card_state` is given."""
    cards = codes.cards.live()
    card_columns = named(card_name=cards.name(), tab_no=cards.number("tab_no"))
    timeline = current_rows(history.where(cards.contains())).select(
        *VERSION_COLUMNS, *card_columns
    )
    if card_state is None:
        return timeline
    states = card_state.groupBy(*MILESTONE_KEY).agg(F.max("state_id").alias("state_id"))
    return timeline.join(states, list(MILESTONE_KEY), "left")


def get_latest_estimates(history: DataFrame) -> DataFrame:
    """Return the current fact per purchase and card if it has a date, otherwise the current forecast."""
    return (
        filter_by_date_types(history, FORECAST, FACT)
        .groupBy(*MILESTONE_KEY)
        .agg(_best_estimate_agg(among=F.lit(True)).alias("estimate"))
        .where("estimate IS NOT NULL")
        .select(*MILESTONE_KEY, "estimate.*")
    )


def get_estimates_as_of(
    history: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute `get_latest_estimates` as of the start of each snapshot date, in one pass over the history."""
    snapshot_dates, created_at = sorted(set(snapshot_dates)), F.col("created_at")
    estimates = F.array(
        [
            _best_estimate_agg(among=created_at < to_timestamp_ntz(day))
            for day in snapshot_dates
        ]
    )
    return (
        filter_by_date_types(history, FORECAST, FACT)
        .where(created_at < to_timestamp_ntz(snapshot_dates[-1]))
        .groupBy(*MILESTONE_KEY)
        .agg(estimates.alias("estimates"))
        .select(
            *MILESTONE_KEY, F.posexplode_outer("estimates").alias("place", "estimate")
        )
        .where("estimate IS NOT NULL")
        .select(
            F.get(F.lit(snapshot_dates), "place").alias("snapshot_date"),
            *MILESTONE_KEY,
            "estimate.*",
        )
    )


def build_new_versions(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `updates` that change their series, with versions continuing from the highest stored one.

    Updates are applied in `created_at`, then `history_id` order. Their incoming `version_no` is ignored.
    """
    stored = current_rows(history).select(
        *SERIES_KEY, "version_no", F.struct(*VALUES).alias("stored")
    )
    is_unchanged = has_same_values(F.struct(*VALUES), F.coalesce("previous", "stored"))

    def number_changes(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        changes = (
            sequencer.walk(df, previous=VALUES)
            .where(~is_unchanged)
            .drop("previous", "stored")
        )
        return sequencer.walk(changes, position="change_no")

    hot_keys = find_hot_keys(updates, *SERIES_KEY)
    joined = salted_lookup_join(
        updates.drop("version_no"), stored, SERIES_KEY, "left", hot_keys
    )
    changes = apply_in_sequence(
        joined, SERIES_KEY, ["created_at", "history_id"], number_changes, hot_keys
    )
    version_no = (zero_if_null("version_no") + F.col("change_no")).try_cast("int")
    return changes.withColumn("version_no", version_no).select(
        "history_id", *VERSION_COLUMNS, "created_at"
    )


def build_change_feed(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per `commit_no` in `incoming` and series whose current values that commit changes.

    `existing` must contain at least the previously current rows. `change_type` is 'insert' for a new series,
    otherwise 'update', with the previous date as `old_date`. Late-arriving versions and changes reverted within
    the same commit produce no row. Each series is pre-aggregated to one row per commit before the window.
    """
    versions = incoming.unionByName(
        existing.select(*CURRENT_COLUMNS), allowMissingColumns=True
    )
    prior_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("commit_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    old, new = F.col("old"), F.col("new")
    return (
        versions.where(has_milestone_key())
        .groupBy(*SERIES_KEY, "commit_no")
        .agg(current_row_agg(F.lit(True)).alias("new"))
        .withColumn("old", F.max(new).over(prior_window))
        .where(
            F.isnotnull("commit_no")
            & (old.isNull() | (new > old) & ~has_same_values(new, old))
        )
        .select(
            "commit_no",
            *SERIES_KEY,
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            *(f"new.{column}" for column in ("history_id", "version_no", *VALUES)),
            old.estimated_date.alias("old_date"),
        )
    )


def deduplicate_versions(history: DataFrame) -> DataFrame:
    """Remove consecutive duplicates from each series and renumber its versions from 1.

    `merged_rows` is the number of input rows collapsed into each output row, and `is_current` flags the last
    row of a series. Rows without a purchase or a card belong to no series and are dropped.
    """

    def keep_changes(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        # Temporarily keep the last row of each series to compute the run length of its final change.
        boundaries = (
            sequencer.walk(
                df, previous=VALUES, following=["history_id"], position="row_no"
            )
            .withColumn(
                "is_change", ~has_same_values(F.struct(*VALUES), F.col("previous"))
            )
            .where("is_change OR following IS NULL")
            .drop("previous", "following")
        )
        runs = sequencer.walk(
            boundaries, following=["row_no", "is_change"], position="change_no"
        )
        return runs.where("is_change")

    is_current = ~holds("following.is_change")
    rows_to_next = zero_if_null(F.col("following.row_no") - F.col("row_no"))
    return apply_in_sequence(
        history.where(has_milestone_key()), SERIES_KEY, VERSION_ORDER, keep_changes
    ).select(
        "history_id",
        *SERIES_KEY,
        F.col("change_no").cast("int").alias("version_no"),
        *VALUES,
        "created_at",
        (rows_to_next + is_current.cast("int")).alias("merged_rows"),
        is_current.alias("is_current"),
    )


def _best_estimate_agg(among: Column) -> Column:
    """Build an aggregate for a card's estimate, using only rows that match the `among` predicate."""

    def get_current_estimate(date_type: int) -> Column:
        row = current_row_agg(
            among & (F.col("date_type") == date_type), ["estimated_date"]
        )
        estimated_date = row.estimated_date
        fields = named(
            date_type=F.lit(date_type),
            version_no=row.version_no,
            estimated_date=estimated_date,
        )
        return F.when(estimated_date.isNotNull(), F.struct(fields))

    return F.coalesce(get_current_estimate(FACT), get_current_estimate(FORECAST))
