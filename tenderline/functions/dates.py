"""Date arithmetic that does not depend on the working-day calendar."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.vocabulary import LATER_THAN_PLAN, WITHIN_PLAN


def has_elapsed(day: Column, today: Column | date, is_confirmed: Column) -> Column:
    """Check whether a meeting has taken place: `day` is in the past, or is today and confirmed."""
    return (day < today) | ((day == today) & is_confirmed)


def plan_indication(day: Column, planned_date: Column) -> Column:
    """Return `LATER_THAN_PLAN` if `day` is after `planned_date`, or `WITHIN_PLAN` if on or before it."""
    return F.when(day > planned_date, LATER_THAN_PLAN).when(
        day <= planned_date, WITHIN_PLAN
    )


def plan_distance(day: Column, planned_date: Column) -> Column:
    """Return the absolute difference between `day` and `planned_date` in calendar days."""
    return F.abs(F.datediff(day, planned_date))


def to_timestamp_ntz(value: date) -> Column:
    """Convert a `datetime`, or a `date` at midnight, to a timestamp literal without a time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
