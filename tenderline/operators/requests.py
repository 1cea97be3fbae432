"""Approval requests, their review steps and the purchases they belong to."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.codes import CodeBook
from tenderline.functions.columns import first_match, holds
from tenderline.operators.events import Event, get_latest_event_dates
from tenderline.operators.hierarchy import filter_by_kind
from tenderline.operators.skew import salted_lookup_join
from tenderline.operators.states import get_current_states
from tenderline.sources.tables import Tables
from tenderline.vocabulary import Card, StateName


def get_all_requests(activity: DataFrame) -> DataFrame:
    """Return one row per `request_id`, with its latest vote deadline as `vote_date`."""
    return filter_by_kind(activity, "request").select(
        F.col("activity_id").alias("request_id"),
        "thread_code",
        "card_version",
        "code",
        F.to_date("created_at").alias("created_date"),
        F.to_date(F.array_max("vote_deadlines")).alias("vote_date"),
    )


def get_live_requests(tables: Tables) -> DataFrame:
    """Return the requests that have a live thread and a state, with their `state_code`."""
    codes = tables.codes
    states = get_current_states(tables.activity_record, codes, "request_id").select(
        "request_id", "state_code"
    )
    live_thread_requests = get_all_requests(tables.activity).where(
        codes.threads.live().contains()
    )
    return live_thread_requests.join(states.where(codes.has_state()), "request_id")


def join_purchase_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Join purchases to their child `requests`, deduplicating pairs linked by multiple edges."""
    purchases = tables.purchase.select("purchase_id")
    return tables.hierarchy.between(
        purchases, "purchase_id", requests, "request_id"
    ).distinct()


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate `request_reviewer` to one row per `request_id`.

    `deadline_date` is the effective deadline, taken from the highest open or approved step even
    if an earlier step is due later. `pending_steps` counts the steps that have not opened yet.
    `last_step_rejected` determines the last step from all rows, including deleted ones.
    """
    is_live = ~F.col("is_deleted")
    verdict = F.col("verdict")
    step_no = F.col("step_no")
    steps = reviews.groupBy("request_id", "step_no").agg(
        F.max(F.when(is_live & (verdict >= v.WAITING), F.col("deadline_at"))).alias(
            "due_at"
        ),
        F.max(F.when(is_live & (verdict == v.APPROVED), F.col("approved_at"))).alias(
            "approved_at"
        ),
        F.bool_or(is_live & F.isnull("deadline_at")).alias("is_pending"),
        F.bool_or(is_live & (verdict == v.REJECTED)).alias("is_vetoed"),
        F.bool_or(is_live & (verdict < v.WAITING)).alias("is_negative"),
    )
    highest_step_deadline = F.max_by("due_at", F.when(F.isnotnull("due_at"), step_no))
    return steps.groupBy("request_id").agg(
        F.to_date(F.coalesce(highest_step_deadline, F.max("due_at"))).alias(
            "deadline_date"
        ),
        F.count(F.when(F.col("is_pending"), step_no)).alias("pending_steps"),
        F.to_date(F.max("approved_at")).alias("approved_date"),
        holds(F.bool_or("is_vetoed")).alias("is_vetoed"),
        holds(F.max_by("is_negative", step_no)).alias("last_step_rejected"),
    )


def is_open(codes: CodeBook) -> Column:
    """Return whether a live request is still awaiting a decision."""
    return ~codes.is_state(*v.CLOSED_REQUEST_STATES)


def build_card_thread_filters(codes: CodeBook) -> dict[Card, Column]:
    """Map each approval card to a predicate that selects its candidates from the live requests."""
    is_abandoned = codes.is_state(*v.ABANDONED_REQUEST_STATES)
    return {
        Card.SPECIFICATION: codes.is_thread(*v.SPECIFICATION_THREADS) & ~is_abandoned,
        Card.PRICE_APPROVAL: codes.is_thread(*v.PRICE_THREADS),
        Card.DOCUMENTS: codes.is_thread(*v.DOCUMENT_THREADS),
        Card.EARLY_CHANGE: codes.is_thread(*v.EARLY_CHANGE_THREADS),
        Card.LATE_CHANGE: codes.is_thread(*v.LATE_CHANGE_THREADS),
        Card.DRAFT_CONTRACT: codes.is_thread(
            *v.TENDER_CONTRACT_THREADS, *v.DIRECT_CONTRACT_THREADS
        ),
    }


def get_latest_requests(tables: Tables) -> DataFrame:
    """Return the latest request (highest id) per purchase and approval card."""
    card_id = first_match(
        (predicate, card)
        for card, predicate in build_card_thread_filters(tables.codes).items()
    )
    requests = get_live_requests(tables).select(
        "request_id", "thread_code", "state_code"
    )
    return (
        join_purchase_requests(
            tables, requests.withColumn("card_id", card_id).where("card_id IS NOT NULL")
        )
        .groupBy("purchase_id", "card_id")
        .agg(
            F.max("request_id").alias("request_id"),
            F.max_by("thread_code", "request_id").alias("thread_code"),
            F.max_by("state_code", "request_id").alias("state_code"),
            F.count("*").alias("request_count"),
        )
    )


def get_agreed_requests(tables: Tables) -> DataFrame:
    """Return the latest request marked agreed in both its state and the log, per purchase and thread name."""
    agreements = get_latest_event_dates(
        tables.activity_log, "request_id", agreed_date=Event.AGREED_AS_REQUEST.value
    )
    requests = get_live_requests(tables).join(agreements, "request_id", "left")
    is_agreement_confirmed = tables.codes.is_state(StateName.AGREED) & F.isnotnull(
        "agreed_date"
    )
    agreed_request_id = F.when(is_agreement_confirmed, F.col("request_id"))
    return (
        tables.hierarchy.between(tables.purchase, "purchase_id", requests, "request_id")
        .groupBy("purchase_id", tables.codes.threads.folded_name().alias("thread_name"))
        .agg(
            F.max(agreed_request_id).alias("request_id"),
            F.max_by("agreed_date", agreed_request_id).alias("agreed_date"),
            (F.max("request_id") > F.max(agreed_request_id)).alias("has_newer"),
        )
        .where("request_id IS NOT NULL")
    )


def get_open_requests(tables: Tables) -> DataFrame:
    """Return each open request with the count of its purchase's open requests on other threads.

    Subtracting the thread's count from the purchase total avoids a self-join. Requests with a null
    thread name are excluded from the counts and get a count of zero.
    """
    thread_name = tables.codes.threads.folded_name().alias("thread_name")
    open_requests = (
        get_live_requests(tables)
        .where(is_open(tables.codes))
        .select("request_id", thread_name)
    )
    requests = join_purchase_requests(tables, open_requests)
    purchase_total = F.sum("count").over(Window.partitionBy("purchase_id"))
    sibling_counts = (
        requests.where("thread_name IS NOT NULL")
        .groupBy("purchase_id", "thread_name")
        .count()
        .select(
            "purchase_id",
            "thread_name",
            (purchase_total - F.col("count")).alias("open_siblings"),
        )
    )
    hot = tables.hierarchy.hot_parents.on("purchase_id")
    requests_with_counts = salted_lookup_join(
        requests, sibling_counts, ["purchase_id", "thread_name"], "left", hot
    )
    return requests_with_counts.fillna({"open_siblings": 0})
