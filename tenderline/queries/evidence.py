"""Per-source queries for the evidence used to compute milestones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderline.functions.columns import named, zero_if_null
from tenderline.functions.purchases import amount_band, examination_days, notice_days
from tenderline.functions.text import link
from tenderline.operators import checkpoints, events, headers, lots, requests
from tenderline.operators.amounts import get_purchases_with_amounts
from tenderline.operators.changes import changed_since
from tenderline.operators.states import get_current_states
from tenderline.queries.defaults import RECENT_WINDOW, DEFAULT_SETTINGS
from tenderline.settings import Settings
from tenderline.sources.tables import Tables
from tenderline.vocabulary import FORECAST_PRICE, PLAN_PRICE


def purchase_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase with its code, current state and the schedule with the latest end date."""
    return headers.build_purchase_headers(Tables.from_parquet(spark, folder))


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of each activity and the number of records flagged as its latest."""
    tables = Tables.from_parquet(spark, folder)
    state_name = tables.codes.states.name().alias("state_name")
    states = get_current_states(tables.activity_record, tables.codes)
    return states.select(
        "activity_id", "record_id", "state_code", state_name, "last_records"
    )


def amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact plan price, forecast price and cost estimate totals for each purchase."""
    return get_purchases_with_amounts(Tables.from_parquet(spark, folder)).select(
        "purchase_id",
        "plan_total",
        "forecast_total",
        "estimate_total",
        zero_if_null("value_rows").alias("value_rows"),
    )


def effective_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's effective price, its amount band and the resulting lead times."""
    amount = F.col("amount")
    return get_purchases_with_amounts(Tables.from_parquet(spark, folder)).select(
        "purchase_id",
        F.when(F.col("plan_governs"), PLAN_PRICE)
        .otherwise(FORECAST_PRICE)
        .alias("amount_name"),
        amount,
        amount_band(amount).alias("band"),
        examination_days(amount).alias("examination_days"),
        notice_days(amount).alias("notice_days"),
    )


def last_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest date on which each activity entered or left each state, or set each flag."""
    return events.summarize_events(Tables.from_parquet(spark, folder).activity_log)


def authorized_events(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each restricted approval in the log and whether the approver was authorized."""
    tables = Tables.from_parquet(spark, folder)
    return events.get_restricted_approvals(
        tables.activity_log, tables.user_account, settings
    )


def lot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's export, bidding and examination dates from the lot catalog."""
    tables = Tables.from_parquet(spark, folder)
    return lots.join_lot_summaries(tables.purchase, tables.lot_export).select(
        "purchase_id",
        zero_if_null("lot_count").alias("lot_count"),
        "export_date",
        "bids_close_date",
        "conclusion_date",
    )


def examination_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each purchase's price examination with the latest due date and whether its status indicates remarks."""
    tables = Tables.from_parquet(spark, folder)
    examined_purchases = lots.join_lot_summaries(
        tables.purchase, tables.lot_export
    ).where("examination_count > 0")
    return examined_purchases.select(
        "purchase_id",
        "examination_count",
        "last_examination.examination_id",
        "last_examination.expected_end",
        lots.examination_status_no(tables.codes).alias("status_no"),
        lots.examination_indication(tables.codes).alias("indication"),
    )


def linked_requests(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each purchase's approval requests with their thread, state, version and URL."""
    tables = Tables.from_parquet(spark, folder)
    request_details = requests.get_live_requests(tables).select(
        "request_id",
        "thread_code",
        "state_code",
        "card_version",
        "created_date",
        "code",
    )
    return requests.join_purchase_requests(tables, request_details).select(
        "purchase_id",
        "request_id",
        *_request_name_columns(tables),
        "card_version",
        "created_date",
        link("code", settings.link_prefix).alias("card_url"),
    )


def latest_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest request per purchase and approval card, across that card's threads."""
    tables = Tables.from_parquet(spark, folder)
    return requests.get_latest_requests(tables).select(
        "purchase_id",
        "card_id",
        "request_id",
        *_request_name_columns(tables),
        "request_count",
    )


def agreed_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest agreed request that has a logged agreement event, per purchase and thread."""
    return requests.get_agreed_requests(Tables.from_parquet(spark, folder))


def parallel_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each open request and whether its purchase has open requests on other threads."""
    return requests.get_open_requests(Tables.from_parquet(spark, folder)).select(
        "purchase_id",
        "request_id",
        "thread_name",
        "open_siblings",
        (F.col("open_siblings") > 0).alias("has_open_sibling"),
    )


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's effective deadline, pending steps, latest approval, rejections and vote date."""
    tables = Tables.from_parquet(spark, folder)
    summaries = requests.summarize_reviews(tables.request_reviewer)
    return (
        requests.get_all_requests(tables.activity)
        .join(summaries, "request_id", "left")
        .select(*summaries.columns, "vote_date")
        .fillna({"pending_steps": 0, "is_vetoed": False, "last_step_rejected": False})
    )


def stage_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the execution checkpoints under each purchase's stages and sub-stages, one row per path."""
    return checkpoints.build_checkpoint_paths(Tables.from_parquet(spark, folder))


def checkpoint_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each purchase's contract execution is complete, with its latest checkpoint dates."""
    return checkpoints.count_checkpoints(Tables.from_parquet(spark, folder))


def hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up checkpoints and payments through stage trees of any depth."""
    return checkpoints.aggregate_stage_trees(Tables.from_parquet(spark, folder))


def changed_purchases(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the purchases that need a refresh because their upstream data changed recently."""
    return changed_since(
        Tables.from_parquet(spark, folder), settings.today - RECENT_WINDOW
    )


def _request_name_columns(tables: Tables) -> list[Column]:
    return named(
        thread_name=tables.codes.threads.name(), state_name=tables.codes.states.name()
    )
