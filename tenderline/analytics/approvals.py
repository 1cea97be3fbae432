"""Approval duration and reviewer workload reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import named
from tenderline.functions.log import enters_state
from tenderline.operators.requests import get_all_requests
from tenderline.sources.tables import Tables


def compute_reviewer_workload(tables: Tables, today: date) -> DataFrame:
    """Return review counts per user and the mean delay of their late approvals in working days."""
    due_date = F.to_date("deadline_at")
    approved_date = F.to_date("approved_at")
    verdict = F.col("verdict")
    is_waiting = verdict == v.WAITING
    is_late = (verdict == v.APPROVED) & (approved_date > due_date)
    measures = {
        "reviews": F.count("*"),
        "waiting": F.count_if(is_waiting),
        "overdue": F.count_if(is_waiting & (due_date <= today)),
        "rejections": F.count_if(verdict == v.REJECTED),
        "late_approvals": F.count_if(is_late),
        "mean_late_workdays": F.avg(
            F.when(is_late, tables.calendar.between(due_date, approved_date))
        ),
    }
    return (
        tables.request_reviewer.where("user_id IS NOT NULL AND NOT is_deleted")
        .groupBy("user_id")
        .agg(*named(**measures))
        .join(tables.user_account, "user_id", "left")
        .select("user_id", "account", *measures)
    )


def compute_survival_curves(tables: Tables, today: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of requests still undecided, by thread and age.

    Open requests are right-censored: they count as at risk up to their current age, so slow
    approvals are not excluded just because they are still pending.
    """
    threads = tables.codes.threads.live()
    logged_date = F.to_date("logged_at")
    created_date = F.col("created_date")
    # Deduplicating by date limits each request to one entry per day, however often it was logged.
    decisions = (
        tables.activity_log.where(
            enters_state(*v.REQUEST_DECISIONS) & (logged_date <= today)
        )
        .groupBy(F.col("activity_id").alias("request_id"))
        .agg(F.collect_set(logged_date).alias("days"))
    )
    age = F.datediff(F.coalesce("decided_on", F.lit(today)), created_date)
    counts_by_age = (
        get_all_requests(tables.activity)
        .where(threads.contains() & (created_date <= today))
        .join(decisions, "request_id", "left")
        .withColumn(
            "decided_on", F.array_min(F.filter("days", lambda day: day >= created_date))
        )
        .groupBy(named(thread_name=threads.folded_name(), age_days=age))
        .agg(F.count("*").alias("requests"), F.count("decided_on").alias("decided"))
    )
    thread_window = Window.partitionBy("thread_name")
    at_risk = F.sum("requests").over(thread_window.orderBy(F.desc("age_days")))
    survival_prob = F.product(1 - F.col("decided") / F.col("at_risk")).over(
        thread_window.orderBy("age_days")
    )
    return (
        counts_by_age.select(
            "thread_name", "age_days", at_risk.alias("at_risk"), "decided"
        )
        .where("decided > 0")
        .withColumn("still_open", survival_prob)
    )
