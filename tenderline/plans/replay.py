"""Reconstruct point-in-time evidence for past days and compute the timelines the rules would have produced.

Only dated or timestamped data can be reconstructed. A purchase's type, method and plans, the edges between
activities, review deadlines, and user rights keep their current values.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import first_match, holds, named, typed_null
from tenderline.functions.dates import to_timestamp_ntz
from tenderline.functions.log import enters_state, sets_flag
from tenderline.functions.text import matches_any
from tenderline.operators.events import EVENT_COLUMNS, filter_candidate_events
from tenderline.operators.hierarchy import build_typed_edges
from tenderline.operators.history import SERIES_KEY, VERSION_ORDER
from tenderline.plans.evidence import gather
from tenderline.plans.run import ENTRY_FIELDS
from tenderline.plans.timeline import timeline
from tenderline.settings import Settings
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.scratch import (
    materialize,
    materialize_partitioned,
    scratch_scope,
)
from tenderline.sources.sinks import AppendTable
from tenderline.sources.tables import Tables

REPLAY_COLUMNS = {"run_date": "date", "purchase_id": "bigint", "seq": "int"} | {
    name: data_type for name, data_type in ENTRY_FIELDS.items() if name != "error"
}

# The creation timestamp column of each table.
CREATED_AT_COLUMNS = {
    "activity": "created_at",
    "activity_log": "logged_at",
    "financial_value": "changed_at",
    "lot_export": "created_at",
    "forecast_history": "created_at",
}

# Maps each approval column of a purchase to its flag in the activity log.
APPROVAL_FLAGS = {
    "is_approved_plan": v.PUBLICATION_FLAG,
    "is_approved_ave": v.MANAGEMENT_FLAG,
    "is_approved_curator": v.CURATOR_FLAG,
    "is_approved_plan_purchase": v.INCLUSION_FLAG,
}


def replay(
    tables: Tables, settings: Settings, days: Iterable[date], path: str
) -> DataFrame:
    """Write the timelines for each of `days` to the table at `path`, and return them with their `run_date`.

    Each day is a separate batch, so days that are already written are skipped. The history is not
    modified, and no day reads the output of another.
    """
    sink = AppendTable(tables.spark, path, REPLAY_COLUMNS)
    days = sorted(set(days))
    if missing_days := [day for day in days if not sink.has(day.isoformat())]:
        with scratch_scope(tables.spark):
            for day, tables_as_of, evidence in _iter_inputs_as_of(
                tables, settings, missing_days
            ):
                # Spark replans after each stage, so materialize to separate the large rule expressions from the joins.
                rows = timeline(
                    tables_as_of,
                    replace(settings, today=day),
                    materialize(evidence, "evidence"),
                )
                sink.append(day.isoformat(), rows.withColumn("run_date", F.lit(day)))
    return sink.read([day.isoformat() for day in days])


def get_inputs_as_of(
    tables: Tables,
    settings: Settings,
    day: date,
    latest_states: DataFrame | None = None,
    edges: DataFrame | None = None,
) -> tuple[Tables, DataFrame]:
    """Return the tables as of the start of `day`, and the evidence that a run would have computed from them.

    Args:
        latest_states: The states and flags, if precomputed for multiple days.
        edges: The unfiltered `build_typed_edges` output with each endpoint's `created_at`, if shared across days.
    """
    day_start = to_timestamp_ntz(day)

    def keep_if_before(timestamp: Column, cutoff: Column | date = day_start) -> Column:
        return F.when(timestamp < cutoff, timestamp)

    def mask_future_conclusions(examination: Column) -> Column:
        times = F.transform(
            examination.conclusion_times, lambda timestamp: keep_if_before(timestamp)
        )
        return examination.withField("conclusion_times", times)

    overrides = {
        name: tables[name].where(F.col(column) < day_start)
        for name, column in CREATED_AT_COLUMNS.items()
    }
    if latest_states is None:
        latest_states = _get_latest_states_and_flags(
            tables.activity_log, tables.codes.states.codes, [day]
        )
    latest_states = latest_states.where(F.col("run_date") == day)
    outcome_columns = ("publishing_date", "final_protocol_date", "finish_date")
    overrides["purchase"] = (
        tables.purchase.join(
            latest_states, F.col("purchase_id") == F.col("activity_id"), "left"
        )
        .withColumns(
            {column: holds(F.col(flag)) for column, flag in APPROVAL_FLAGS.items()}
        )
        .withColumns(
            {column: keep_if_before(F.col(column), day) for column in outcome_columns}
        )
        .withColumn(
            "contract_end_date",
            F.when(F.isnotnull("finish_date"), F.col("contract_end_date")),
        )
        .select(tables.purchase.columns)
    )
    overrides["activity_record"] = latest_states.where("state_code IS NOT NULL").select(
        F.col("activity_id").alias("record_id"),
        "activity_id",
        "state_code",
        F.lit(True).alias("is_last"),
    )
    overrides["activity"] = overrides["activity"].withColumn(
        "fact_date", keep_if_before(F.col("fact_date"), day)
    )
    if edges is not None:
        edges = _filter_edges_before(edges, day_start).withColumn(
            "fact_date", keep_if_before(F.col("fact_date"), day)
        )
    examinations = F.transform("examinations", mask_future_conclusions)
    overrides["lot_export"] = overrides["lot_export"].withColumn(
        "examinations", examinations
    )
    verdict = F.when(F.col("approved_at") >= day_start, v.WAITING).otherwise(
        F.col("verdict")
    )
    review_columns = {
        "verdict": verdict,
        "approved_at": keep_if_before(F.col("approved_at")),
    }
    overrides["request_reviewer"] = tables.request_reviewer.withColumns(review_columns)

    tables_as_of = tables.replace(**overrides)
    # Purchases can share a lot, so mask its bid closing date per purchase rather than in the lot catalog.
    bids_close_date = F.when(F.isnotnull("publishing_date"), F.col("bids_close_date"))
    return tables_as_of, gather(tables_as_of, settings, edges=edges).withColumn(
        "bids_close_date", bids_close_date
    )


def _iter_inputs_as_of(
    tables: Tables, settings: Settings, days: Sequence[date]
) -> Iterator[tuple[date, Tables, DataFrame]]:
    """Yield each of the sorted `days` with its tables and evidence from `get_inputs_as_of`.

    The log, the history and the edges are preprocessed once, regardless of the number of days. Each day
    then reads only its own partition of states, and the partitions of events and versions that precede it.
    """

    def partition_by_first_day(name: str, rows: DataFrame, *columns: str) -> DataFrame:
        visible_rows = _add_first_visible_day(
            rows.select(*columns, CREATED_AT_COLUMNS[name]),
            CREATED_AT_COLUMNS[name],
            days,
        )
        return materialize_partitioned(visible_rows, "first_day", name)

    log = tables.activity_log
    history = tables.forecast_history
    state_codes = tables.codes.states.codes
    dated_edges = build_typed_edges(
        tables.activity_relation, tables.activity, "created_at"
    )
    events, versions, latest_states, edges, _ = run_concurrently(
        tables.spark,
        lambda: partition_by_first_day(
            "activity_log", filter_candidate_events(log), *EVENT_COLUMNS
        ),
        lambda: partition_by_first_day(
            "forecast_history", history, *SERIES_KEY, *VERSION_ORDER, "estimated_date"
        ),
        lambda: _get_latest_states_and_flags(log, state_codes, days),
        lambda: materialize_partitioned(dated_edges, "child_kind", "edges"),
        # Preload the calendar so that every day's tables reuse it.
        lambda: tables.calendar,
    )
    for day in days:
        is_visible = F.col("first_day") <= day
        inputs = tables.replace(
            activity_log=events.where(is_visible),
            forecast_history=versions.where(is_visible),
        )
        yield day, *get_inputs_as_of(inputs, settings, day, latest_states, edges)


def _add_first_visible_day(
    rows: DataFrame, created_at_column: str, days: Sequence[date]
) -> DataFrame:
    """Add `first_day`, the first of the sorted `days` after each row's creation, and drop rows that have none."""
    first_day = first_match(
        (F.col(created_at_column) < to_timestamp_ntz(day), F.lit(day)) for day in days
    )
    return rows.where(F.col(created_at_column) < to_timestamp_ntz(days[-1])).withColumn(
        "first_day", first_day
    )


def _filter_edges_before(edges: DataFrame, cutoff: Column) -> DataFrame:
    """Return the edges whose parent schedule, and those whose child, was created before `cutoff`."""
    parent_kind = F.col("parent_kind")
    parent_exists = F.col("parent_created_at") < cutoff
    schedule_edges = edges.where(
        parent_exists & (parent_kind == "schedule")
    ).withColumn("child_kind", typed_null("string"))
    stage_parent_kind = F.when(parent_exists & (parent_kind == "stage"), "stage")
    child_edges = edges.where(F.col("child_created_at") < cutoff).withColumn(
        "parent_kind", stage_parent_kind
    )
    return schedule_edges.unionByName(child_edges)


def _get_latest_states_and_flags(
    log: DataFrame, state_codes: list[int], days: Sequence[date]
) -> DataFrame:
    """Return each activity's latest state among `state_codes` and the latest value of each approval flag.

    An activity gets one row for each of the sorted `days`, as `run_date`, starting from the first day on which
    a state or flag is visible. The log is pre-aggregated, so even a high-volume activity contributes at most
    one row per day to the window.
    """

    def get_latest_value(value: Column, condition: Column) -> Column:
        return F.max_by(value, F.when(condition, F.struct("logged_at", "log_id")))

    def is_valid_on(day: Column) -> Column:
        return (day >= F.col("first_day")) & ~holds(day >= F.col("next_day"))

    flags = APPROVAL_FLAGS.values()
    is_transition = enters_state(*state_codes)
    latest = {
        flag: get_latest_value(holds(sets_flag(flag)), matches_any("field_name", flag))
        for flag in flags
    }
    latest["state_code"] = get_latest_value(
        F.col("new_value").try_cast("int"), is_transition
    )
    activity_window = Window.partitionBy("activity_id").orderBy("first_day")
    forward_filled = {
        name: F.last(name, ignorenulls=True).over(activity_window) for name in latest
    }
    states = (
        _add_first_visible_day(
            log.where(is_transition | matches_any("field_name", *flags)),
            "logged_at",
            days,
        )
        .groupBy("activity_id", "first_day")
        .agg(*named(**latest))
        .withColumns(
            forward_filled | {"next_day": F.lead("first_day").over(activity_window)}
        )
        .select(
            "activity_id",
            *latest,
            F.explode(F.filter(F.lit(list(days)), is_valid_on)).alias("run_date"),
        )
    )
    return materialize_partitioned(states, "run_date", "states")
