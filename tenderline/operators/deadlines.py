"""Row-level due date calculations based on the working calendar."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.calendar import WorkCalendar
from tenderline.functions.columns import holds, translate
from tenderline.functions.log import enters_state
from tenderline.vocabulary import STATE_LEAD_DAYS, WAITING, Error

DECISION_DAYS = 2


def compute_state_due_dates(log: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Return deduplicated transitions into states with a lead time, with the due date for leaving each."""
    state_code = F.col("new_value").try_cast("int")
    return (
        log.where(enters_state(*STATE_LEAD_DAYS))
        .select(
            "log_id",
            "activity_id",
            state_code.alias("state_code"),
            translate(state_code, STATE_LEAD_DAYS, "int").alias("lead_days"),
            F.to_date("logged_at").alias("entered_date"),
        )
        .distinct()
        .withColumn(
            "due_date", calendar.after(F.col("lead_days"), F.col("entered_date"))
        )
    )


def compute_contract_end_dates(
    purchases: DataFrame, calendar: WorkCalendar
) -> DataFrame:
    """Compute each signed contract's end date from its duration, or set `error` if that is not possible."""
    end_date = calendar.add_duration(
        F.col("finish_date"), F.col("duration_days"), F.col("calendar_code")
    )
    error = F.when(F.isnull("calendar_code"), Error.MISSING_CALENDAR_ID).otherwise(
        Error.MISSING_ANCHOR
    )
    return (
        purchases.where("finish_date IS NOT NULL")
        .withColumn("end_date", end_date)
        .select(
            "purchase_id",
            "end_date",
            F.when(F.isnull("end_date"), error).alias("error"),
        )
    )


def compute_lot_slots(lots: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Assign each lot export to a working day, a weekly review slot and a half-monthly publication slot."""
    export_date = F.to_date("created_at")
    return lots.select(
        "lot_id",
        export_date.alias("export_date"),
        calendar.roll(export_date).alias("workday"),
        calendar.next_weekly_slot(export_date).alias("weekly_slot"),
        calendar.next_half_month_slot(export_date).alias("half_month_slot"),
    )


def reschedule_reviews(
    reviews: DataFrame, calendar: WorkCalendar, today: date
) -> DataFrame:
    """Move overdue deadlines of pending reviews past `today` and compute each review's decision date."""
    deadline = F.to_date("deadline_at")
    return reviews.where(~F.col("is_deleted") & (F.col("verdict") == WAITING)).select(
        "review_id",
        "request_id",
        deadline.alias("deadline_date"),
        holds(deadline <= today).alias("is_overdue"),
        calendar.bump(deadline, today).alias("expected_date"),
        calendar.rebase(DECISION_DAYS, deadline, today).alias("decision_date"),
    )
