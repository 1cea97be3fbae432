"""Process mining reports on the purchase state transitions in the activity log."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.functions.columns import is_in, named, zero_if_null
from tenderline.functions.log import is_state_change
from tenderline.functions.text import normalize_text
from tenderline.operators.events import (
    find_hot_activities,
    get_listed_state_entries,
    get_state_entries,
)
from tenderline.operators.hierarchy import filter_by_kind
from tenderline.operators.sequences import (
    Sequencer,
    apply_in_sequence,
    add_previous_row,
)
from tenderline.operators.skew import salted_lookup_join
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables
from tenderline.vocabulary import PURCHASE_ENDINGS

ACTIVITY_KEY = ["activity_id"]
LOG_ORDER = ["logged_at", "log_id"]


def build_state_intervals(log: DataFrame) -> DataFrame:
    """Return each activity's contiguous intervals in a state. A `visit_no` above 1 indicates rework."""

    def number_intervals(entries: DataFrame, sequencer: Sequencer) -> DataFrame:
        interval_starts = (
            sequencer.walk(entries, previous=["state"])
            .where(_is_interval_start())
            .drop("previous")
        )
        numbered_df = sequencer.walk(
            interval_starts, following=["logged_at"], position="stay_no"
        )
        return sequencer.within("state").walk(numbered_df, position="visit_no")

    return apply_in_sequence(
        get_state_entries(log),
        ACTIVITY_KEY,
        LOG_ORDER,
        number_intervals,
        find_hot_activities(log),
    ).select(
        "activity_id",
        "stay_no",
        "state",
        F.col("logged_at").alias("entered_at"),
        F.col("following.logged_at").alias("left_at"),
        "visit_no",
    )


def compute_dwell_times(tables: Tables) -> DataFrame:
    """Summarize the working days purchases spend in each state, including rework, by budget holder.

    Quantiles are exact. They are computed from a histogram that stays small because the calendar limits
    the number of distinct durations.
    """
    hot_keys = find_hot_activities(tables.activity_log)
    dwell_days = tables.calendar.between(
        F.to_date("previous.logged_at"), F.to_date("logged_at")
    )
    activity_dwell_times = (
        add_previous_row(
            get_state_entries(tables.activity_log),
            ACTIVITY_KEY,
            LOG_ORDER,
            ["state", *LOG_ORDER],
            hot_keys,
        )
        .where("previous.log_id != log_id")
        .groupBy("activity_id", F.col("previous.state").alias("state"))
        .agg(F.sum(dwell_days).alias("days"))
    )
    days = F.col("days")
    count = F.col("count")
    window = Window.partitionBy("owner_code", "state")
    histogram = (
        salted_lookup_join(
            activity_dwell_times,
            _get_purchase_owners(tables),
            "activity_id",
            hot=hot_keys,
        )
        .groupBy("owner_code", "state", "days")
        .count()
        .withColumns(
            {
                "so_far": F.sum(count).over(window.orderBy(days)),
                "total": F.sum(count).over(window),
            }
        )
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, days))

    return histogram.groupBy("owner_code", "state").agg(
        F.sum(count).alias("purchases"),
        (F.sum(days * count) / F.sum(count)).alias("mean_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        F.max(days).alias("max_days"),
    )


def count_transitions(tables: Tables) -> DataFrame:
    """Count the transitions between each pair of states for purchases and requests."""
    transition_counts = (
        tables.activity_log.where(F.isnotnull("activity_id") & is_state_change())
        .select(
            "log_id",
            "activity_id",
            *named(
                from_state=normalize_text("old_value"),
                to_state=normalize_text("new_value"),
            )
        )
        .distinct()
        .groupBy("activity_id", "from_state", "to_state")
        .count()
    )
    activity_kinds = filter_by_kind(tables.activity, "purchase", "request").select(
        "activity_id", normalize_text("kind").alias("kind")
    )
    return (
        salted_lookup_join(
            transition_counts,
            activity_kinds,
            "activity_id",
            hot=find_hot_activities(tables.activity_log),
        )
        .groupBy("kind", "from_state", "to_state")
        .agg(F.sum("count").alias("moves"), F.count("*").alias("activities"))
        .withColumn(
            "share",
            F.col("moves")
            / F.sum("moves").over(Window.partitionBy("kind", "from_state")),
        )
    )


def compute_daily_backlog(tables: Tables, today: date) -> DataFrame:
    """Count the purchases in each state at the end of every working day up to `today`.

    Uses a running sum of state entries and exits, so the cost scales with the log size rather than
    purchases times days. Each window partition has at most one row per working day.
    """
    calendar = tables.calendar
    last_day = calendar.ordinal(F.lit(today))
    effective_day = calendar.ordinal(F.date_sub(F.to_date("logged_at"), 1)) + 1
    end_of_day_states = (
        get_state_entries(tables.activity_log)
        .groupBy("activity_id", effective_day.alias("day"))
        .agg(F.max_by("state", F.struct(*LOG_ORDER)).alias("state"))
        .join(_get_purchase_owners(tables), "activity_id")
        .withColumn(
            "earlier",
            F.lag("state").over(Window.partitionBy("activity_id").orderBy("day")),
        )
        .where(F.col("day") <= last_day)
    )
    state_window = Window.partitionBy("state").orderBy("day")
    running_counts = (
        end_of_day_states.selectExpr(
            "day", "stack(2, state, 1, earlier, -1) AS (state, change)"
        )
        .where("state IS NOT NULL")
        .groupBy("state", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("purchases", F.sum("change").over(state_window))
        .withColumn(
            "until_day", F.coalesce(F.lead("day").over(state_window) - 1, last_day)
        )
    )
    return (
        running_counts.where("purchases > 0")
        .withColumn("day", F.explode(F.sequence("day", "until_day")))
        .select(
            calendar.workday(F.col("day")).alias("calendar_date"), "state", "purchases"
        )
    )


def rank_process_variants(tables: Tables) -> DataFrame:
    """Rank process variants (state sequences) by purchase count, and count state re-entries for each."""
    log = tables.activity_log
    state_visits = (
        add_previous_row(
            get_state_entries(log),
            ACTIVITY_KEY,
            LOG_ORDER,
            ["state"],
            find_hot_activities(log),
        )
        .where(_is_interval_start())
        .groupBy("activity_id", "state")
        .agg(
            F.min(F.struct(*LOG_ORDER)).alias("first_entry"),
            (F.count("*") - 1).alias("returns"),
        )
    )
    ordered_states = F.sort_array(F.collect_list(F.struct("first_entry", "state")))
    variants = materialize(
        state_visits.join(_get_purchase_owners(tables), "activity_id")
        .groupBy("activity_id")
        .agg(
            F.array_join(ordered_states.state, ">").alias("variant"),
            F.sum("returns").alias("returns"),
        )
        .groupBy("variant")
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col("returns") > 0).alias("reworked"),
            F.sum("returns").alias("return_count"),
        ),
        "variants",
    )
    # n purchases yield fewer than sqrt(2n) distinct counts, so an unpartitioned window is safe here.
    num_higher_ranked = F.sum("count").over(
        Window.orderBy(F.desc("purchases"))
    ) - F.col("count")
    ranks = (
        variants.groupBy("purchases")
        .count()
        .select("purchases", (num_higher_ranked + 1).alias("variant_rank"))
    )
    return salted_lookup_join(variants, ranks, "purchases").select(
        *variants.columns, "variant_rank"
    )


def estimate_remaining_days(tables: Tables, num_iterations: int = 50) -> DataFrame:
    """Estimate the calendar days from each state until a purchase reaches a terminal state, by budget holder.

    The log is aggregated into one Markov chain per budget holder. Only a purchase's first transition
    between two states is counted, so a looping purchase cannot dominate. Each chain has at most one entry
    per pair of listed states, and is solved within a single row by `num_iterations` rounds of value iteration.
    """
    log = tables.activity_log
    entries = get_listed_state_entries(log, tables.codes.states.codes)
    source = F.col("previous.state_code")
    target = F.col("state_code")
    days = F.datediff(F.to_date("logged_at"), F.to_date("previous.logged_at"))
    first_transitions = (
        add_previous_row(
            entries,
            ACTIVITY_KEY,
            LOG_ORDER,
            ["state_code", "logged_at"],
            find_hot_activities(log),
        )
        .where((source != target) & ~is_in(source, PURCHASE_ENDINGS))
        .groupBy("activity_id", *named(source=source, target=target))
        .agg(F.min_by(days, F.struct(*LOG_ORDER)).alias("days"))
    )
    chains = (
        first_transitions.join(_get_purchase_owners(tables), "activity_id")
        .groupBy("owner_code", "source", "target")
        .agg(F.count("*").alias("moves"), F.sum("days").alias("days"))
        .groupBy("owner_code", "source")
        .agg(
            F.sum("moves").alias("moves"),
            F.sum("days").cast("double").alias("days"),
            F.sort_array(F.collect_list(F.struct("target", "moves"))).alias("exits"),
        )
        .groupBy("owner_code")
        .agg(
            F.collect_list(F.struct("source", "moves", "days", "exits")).alias("states")
        )
    )

    def update_estimates(estimates: Column, _: Column) -> Column:
        def add_remaining_days(acc: Column, transition: Column) -> Column:
            return acc + transition.moves * zero_if_null(estimates[transition.target])

        def compute_expected_days(state: Column) -> Column:
            return (
                F.aggregate(state.exits, state.days, add_remaining_days) / state.moves
            )

        return F.map_from_arrays(
            "states.source", F.transform("states", compute_expected_days)
        )

    initial_estimates = F.create_map().cast("map<int,double>")
    return (
        chains.withColumn(
            "expected",
            F.aggregate(
                F.array_repeat(F.lit(0), num_iterations),
                initial_estimates,
                update_estimates,
            ),
        )
        .select("owner_code", "expected", F.inline("states"))
        .withColumn("expected_days", F.col("expected")[F.col("source")])
        .select(
            "owner_code", F.col("source").alias("state_code"), "moves", "expected_days"
        )
    )


def _is_interval_start() -> Column:
    return ~F.equal_null("state", "previous.state")


def _get_purchase_owners(tables: Tables) -> DataFrame:
    return tables.purchase.select(
        F.col("purchase_id").alias("activity_id"), "owner_code"
    )
