"""Purchase header attributes and forecast eligibility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.codes import CodeBook
from tenderline.functions.columns import holds, is_in, zero_if_null
from tenderline.functions.purchases import is_special
from tenderline.operators.hierarchy import filter_by_kind
from tenderline.operators.states import get_current_states
from tenderline.settings import Settings
from tenderline.sources.tables import Tables
from tenderline.vocabulary import (
    EXCLUDED_CONTRACT_TYPES,
    EXCLUDED_PLACING_METHODS,
    Status,
)


def get_purchase_codes(tables: Tables) -> DataFrame:
    """Return the external `code` that callers use to identify each `purchase_id`."""
    return tables.activity.select(F.col("activity_id").alias("purchase_id"), "code")


def get_purchase_states(tables: Tables) -> DataFrame:
    """Return the output of `get_current_states`, keyed by `purchase_id`."""
    return get_current_states(tables.activity_record, tables.codes, "purchase_id")


def summarize_schedules(tables: Tables) -> DataFrame:
    """Return the schedule count and latest-ending schedule for each `purchase_id` with a parent schedule."""
    schedules = filter_by_kind(tables.activity, "schedule").withColumnRenamed(
        "activity_id", "schedule_id"
    )
    return (
        tables.hierarchy.to_children(schedules, "schedule_id", "purchase_id")
        .groupBy("purchase_id")
        .agg(
            F.count_distinct("schedule_id").alias("schedule_count"),
            F.max_by("schedule_id", F.struct("schedule_end", "schedule_id")).alias(
                "schedule_id"
            ),
            F.max("schedule_end").alias("schedule_end"),
        )
    )


def build_purchase_headers(tables: Tables) -> DataFrame:
    """Return the code, state and latest schedule of each purchase that has an activity and a state."""
    return (
        tables.purchase.join(get_purchase_codes(tables), "purchase_id")
        .join(
            get_purchase_states(tables).where(tables.codes.has_state()), "purchase_id"
        )
        .join(summarize_schedules(tables), "purchase_id", "left")
        .select(
            "purchase_id",
            "code",
            tables.codes.states.name().alias("state_name"),
            zero_if_null("placing_method").alias("placing_method"),
            is_special().alias("is_special"),
            zero_if_null("schedule_count").alias("schedule_count"),
            "schedule_id",
            "schedule_end",
        )
    )


def eligibility_status(codes: CodeBook, settings: Settings) -> Column:
    """Return the status for the first eligibility check a purchase fails, or 'eligible' if all pass.

    Expects the purchase to be joined to its code, state, schedule and amounts.
    """
    is_out_of_scope = (
        is_in("contract_type", EXCLUDED_CONTRACT_TYPES)
        | is_in("placing_method", EXCLUDED_PLACING_METHODS)
        | (F.year("schedule_end") < settings.first_schedule_year)
    )
    return (
        F.when(F.isnull("code") | ~codes.has_state(), Status.NOT_FOUND)
        .when(is_out_of_scope, Status.EXCLUDED)
        .when(~holds("has_price"), Status.NO_PRICE)
        .when(F.col("is_cancelled"), Status.CANCELLED)
        .when(F.isnull("start_date"), Status.NO_START)
        .otherwise(Status.ELIGIBLE)
    )
