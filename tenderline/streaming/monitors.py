"""Incremental views of throughput, turnaround and delay, corrected as late rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import named, translate
from tenderline.functions.log import enters_state
from tenderline.functions.text import matches_any
from tenderline.operators.events import get_listed_state_entries
from tenderline.operators.hierarchy import get_ids_by_kind
from tenderline.operators.history import (
    MILESTONE_KEY,
    VERSION_ORDER,
    get_dated_forecasts,
    filter_by_cards,
)
from tenderline.operators.key_sets import prefilter_by_keys
from tenderline.operators.sequences import add_previous_row
from tenderline.operators.skew import salted_lookup_join
from tenderline.settings import Settings
from tenderline.sources.commits import PendingCommit, Snapshot
from tenderline.sources.schemas import TIMESTAMP
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables
from tenderline.streaming.committing import (
    TransactionalStreamJob,
    append_and_get_affected_rows,
    make_keyed_table,
    get_current_rows,
    upsert,
)
from tenderline.vocabulary import State


class DailyTransitionsJob(TransactionalStreamJob):
    """Counts the transitions into each state per day and budget holder.

    Distinct counts are not additive, so the days affected by a batch are recomputed.
    """

    GROUP = {"log_date": "date", "owner_code": "int", "state_code": "int"}
    ENTRY = GROUP | {"log_id": "bigint", "purchase_id": "bigint"}
    ENTRIES = make_keyed_table(
        "entries", ENTRY, ["log_date", "log_id"], is_searched=True
    )
    COUNTS = make_keyed_table(
        "counts", GROUP | {"entries": "bigint", "purchases": "bigint"}, list(GROUP)
    )
    TABLES = ENTRIES, COUNTS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_listed_state_entries(
            stream_df, self.tables.codes.states.codes
        ).select(
            "log_id",
            "state_code",
            *named(purchase_id=F.col("activity_id"), log_date=F.to_date("logged_at"))
        )

    def apply(self, batch_df: DataFrame, commit: PendingCommit) -> None:
        purchases = prefilter_by_keys(
            self.tables.reopened().purchase, batch_df, "purchase_id"
        )
        owners = purchases.select("purchase_id", "owner_code")
        enriched_df = salted_lookup_join(
            batch_df, owners, "purchase_id", row_id="log_id"
        )
        entries = append_and_get_affected_rows(commit, self.ENTRIES, enriched_df)
        counts = entries.groupBy(*self.GROUP).agg(
            F.count("*").alias("entries"),
            F.count_distinct("purchase_id").alias("purchases"),
        )
        upsert(commit, self.COUNTS, counts)

    def report(self, snapshot: Snapshot) -> DataFrame:
        return get_current_rows(snapshot, self.COUNTS)


class ApprovalTimesJob(TransactionalStreamJob):
    """Pairs each request's first submission with the first decision at or after it.

    All submissions and decisions are retained, since a late submission can match a previously ignored decision.
    Ids are filtered to requests at read time, so an activity may arrive after its log rows.
    """

    OUTCOMES = {
        State.AGREED: "agreed",
        State.REJECTED: "rejected",
        State.WITHDRAWN: "canceled",
    }
    EVENT = {
        "request_id": "bigint",
        "log_id": "bigint",
        "logged_at": TIMESTAMP,
        "state_code": "int",
    }
    TURNAROUND = {
        "request_id": "bigint",
        "sent_at": TIMESTAMP,
        "decided_at": TIMESTAMP,
        "outcome": "string",
        "turnaround_days": "int",
    }
    EVENTS = make_keyed_table(
        "events", EVENT, ["request_id", "log_id"], is_searched=True
    )
    TIMES = make_keyed_table("times", TURNAROUND, ["request_id"])
    TABLES = EVENTS, TIMES

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = get_listed_state_entries(
            stream_df, [State.ON_AGREEMENT, *self.OUTCOMES]
        )
        return events.withColumnRenamed("activity_id", "request_id")

    def apply(self, batch_df: DataFrame, commit: PendingCommit) -> None:
        events = append_and_get_affected_rows(commit, self.EVENTS, batch_df)
        is_submission = F.col("state_code") == State.ON_AGREEMENT
        first_submissions = (
            events.where(is_submission)
            .groupBy("request_id")
            .agg(F.min("logged_at").alias("sent_at"))
        )
        is_decision = ~is_submission & (F.col("logged_at") >= F.col("sent_at"))
        outcome = translate(F.col("decision.state_code"), self.OUTCOMES, "string")
        turnaround_times = (
            salted_lookup_join(events, first_submissions, "request_id", row_id="log_id")
            .groupBy("request_id", "sent_at")
            .agg(
                F.min(
                    F.when(is_decision, F.struct("logged_at", "log_id", "state_code"))
                ).alias("decision")
            )
            .select(
                "request_id",
                "sent_at",
                F.col("decision.logged_at").alias("decided_at"),
                F.coalesce(outcome, F.lit("open")).alias("outcome"),
                F.datediff(F.to_date("decision.logged_at"), F.to_date("sent_at")).alias(
                    "turnaround_days"
                ),
            )
        )
        upsert(commit, self.TIMES, turnaround_times)

    def report(self, snapshot: Snapshot) -> DataFrame:
        requests = get_ids_by_kind(
            self.tables.reopened().activity, "request", "request_id"
        )
        return get_current_rows(snapshot, self.TIMES).join(
            requests, "request_id", "left_semi"
        )


class SilencesJob(TransactionalStreamJob):
    """Finds gaps longer than `quiet_days` in the logged activity of a purchase.

    The job stores one row per purchase and active day, regardless of the number of log rows. Gaps are
    derived at read time, so a late row automatically splits or removes a gap, and the same table
    works for any `today`. Unknown ids are retained too, as they may turn out to be purchases.
    """

    KEYS = {"purchase_id": "bigint", "day": "date"}
    ACTIVE_DAYS = make_keyed_table(
        "active_days", KEYS | {"ends": "boolean"}, list(KEYS), ["ends"]
    )
    TABLES = (ACTIVE_DAYS,)

    def __init__(
        self, tables: Tables, folder: str, settings: Settings, quiet_days: int = 30
    ):
        super().__init__(tables, folder, settings)
        self.quiet_days = quiet_days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        key_cols = named(purchase_id=F.col("activity_id"), day=F.to_date("logged_at"))
        return stream_df.select(
            *key_cols, enters_state(*v.PURCHASE_ENDINGS).alias("ends")
        ).dropna(subset=list(self.KEYS))

    def apply(self, batch_df: DataFrame, commit: PendingCommit) -> None:
        tables = self.tables.reopened()
        active_days = materialize(
            batch_df.groupBy(*self.KEYS).agg(F.bool_or("ends").alias("ends")), "days"
        )
        non_purchase_ids = tables.activity.where(
            ~matches_any("kind", "purchase")
        ).select("activity_id")
        excluded_ids = prefilter_by_keys(
            non_purchase_ids.toDF("purchase_id"), active_days, "purchase_id"
        ).join(
            prefilter_by_keys(tables.purchase, active_days, "purchase_id"),
            "purchase_id",
            "left_anti",
        )
        upsert(
            commit,
            self.ACTIVE_DAYS,
            active_days.join(excluded_ids, "purchase_id", "left_anti"),
        )

    def report(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per inactivity gap. `resumed_on` is null if the gap is still open today."""
        ended_on = F.min(F.when(F.col("ends"), F.col("day")))
        last_day = F.least("ended_on", F.lit(self.settings.current().today))
        resumed_on = F.get("days", F.col("position") + 1)
        gap_days = F.datediff(F.coalesce(resumed_on, last_day), "quiet_since")
        return (
            get_current_rows(snapshot, self.ACTIVE_DAYS)
            .groupBy("purchase_id")
            .agg(
                *named(
                    active_days=F.sort_array(F.collect_list("day")), ended_on=ended_on
                )
            )
            .join(self.tables.reopened().purchase, "purchase_id", "left_semi")
            .withColumn("days", F.filter("active_days", lambda day: day <= last_day))
            .select("*", F.posexplode_outer("days").alias("position", "quiet_since"))
            .where(gap_days > self.quiet_days)
            .select(
                "purchase_id",
                "quiet_since",
                *named(resumed_on=resumed_on, quiet_days=gap_days)
            )
        )


class SlipAlertsJob(TransactionalStreamJob):
    """Raises an alert when a notice or execution forecast falls behind its plan.

    A forecast that stays behind plan alerts only once. An out-of-order version can raise or retract
    the next version's alert, so the table stores an `is_raised` flag for every version behind plan.
    """

    source = "forecast_history"

    VERSION = {
        "history_id": "bigint",
        "purchase_id": "bigint",
        "card_id": "int",
        "estimated_date": "date",
    }
    ALERT = VERSION | {"previous_date": "date", "deviation_days": "int"}
    FORECAST = VERSION | {
        "version_no": "int",
        "indication": "int",
        "deviation_days": "int",
    }
    FORECASTS = make_keyed_table(
        "forecasts", FORECAST, ["purchase_id", "history_id"], is_searched=True
    )
    ALERTS = make_keyed_table(
        "alerts", ALERT | {"is_raised": "boolean"}, ["purchase_id", "history_id"]
    )
    TABLES = FORECASTS, ALERTS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_dated_forecasts(filter_by_cards(stream_df, *v.PLANNED_CARDS)).select(
            *self.FORECAST
        )

    def apply(self, batch_df: DataFrame, commit: PendingCommit) -> None:
        forecasts = append_and_get_affected_rows(commit, self.FORECASTS, batch_df)
        alerts = (
            add_previous_row(
                forecasts,
                MILESTONE_KEY,
                VERSION_ORDER,
                ["estimated_date", "indication"],
            )
            .where(F.col("indication") == v.LATER_THAN_PLAN)
            .withColumn("previous_date", F.col("previous.estimated_date"))
            .withColumn("is_raised", ~F.equal_null("previous.indication", "indication"))
        )
        upsert(commit, self.ALERTS, alerts)

    def report(self, snapshot: Snapshot) -> DataFrame:
        return (
            get_current_rows(snapshot, self.ALERTS)
            .where("is_raised")
            .select(*self.ALERT)
        )
