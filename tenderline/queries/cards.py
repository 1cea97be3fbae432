"""Queries that compute a single milestone for every applicable purchase.

These use the same rules as a full run, but skip the eligibility checks and read earlier cards from the
stored history. Each reads only the tables that its rule depends on.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenderline.plans.timeline import build_card_rows
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.settings import Settings
from tenderline.sources.tables import Tables
from tenderline.vocabulary import Card

DATE_COLUMNS = ("date_type", "estimated_date")
DATE_AND_URL_COLUMNS = (*DATE_COLUMNS, "card_url")
DEVIATION_COLUMNS = ("indication", "deviation_days")


def card_01_preparation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast completion date of each purchase's initial preparation."""
    return _query_card(spark, folder, settings, Card.PREPARATION, DATE_COLUMNS)


def card_02_back_office(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast completion date of the back office review."""
    return _query_card(spark, folder, settings, Card.BACK_OFFICE, DATE_COLUMNS)


def card_03_specification(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast approval date of a special purchase's specification."""
    return _query_card(
        spark, folder, settings, Card.SPECIFICATION, DATE_AND_URL_COLUMNS
    )


def card_04_classifier_check(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast date of the classifier code check by an authorized user."""
    return _query_card(
        spark, folder, settings, Card.CLASSIFIER_CHECK, DATE_AND_URL_COLUMNS
    )


def card_06_price_approval(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast approval date of the price justification."""
    return _query_card(
        spark, folder, settings, Card.PRICE_APPROVAL, DATE_AND_URL_COLUMNS
    )


def card_07_documents(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast approval date of the tender documents."""
    return _query_card(spark, folder, settings, Card.DOCUMENTS, DATE_AND_URL_COLUMNS)


def card_08_budget_group(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast decision date of the budget holder's working group."""
    return _query_card(spark, folder, settings, Card.BUDGET_GROUP, DATE_AND_URL_COLUMNS)


def card_09_management(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast date on which management accepts the purchase."""
    return _query_card(spark, folder, settings, Card.MANAGEMENT, DATE_COLUMNS)


def card_10_schedule_inclusion(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast date on which a planner adds the purchase to the schedule."""
    return _query_card(spark, folder, settings, Card.SCHEDULE_INCLUSION, DATE_COLUMNS)


def card_11_lot_export(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast date of the lot's export to the catalog."""
    return _query_card(spark, folder, settings, Card.LOT_EXPORT, DATE_COLUMNS)


def card_12_change_request(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast approval date of the pre-export change request."""
    return _query_card(spark, folder, settings, Card.EARLY_CHANGE, DATE_AND_URL_COLUMNS)


def card_14_executive_review(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the date of the weekly executive review that follows a lot's export."""
    return _query_card(spark, folder, settings, Card.EXECUTIVE_REVIEW, DATE_COLUMNS)


def card_15_oversight(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the date of the oversight committee meeting for a single-supplier purchase."""
    return _query_card(spark, folder, settings, Card.OVERSIGHT, DATE_COLUMNS)


def card_16_examination(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast end date of a large purchase's price examination and whether it has remarks."""
    return _query_card(
        spark, folder, settings, Card.EXAMINATION, (*DATE_COLUMNS, "indication")
    )


def card_19_mayor(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast date of the mayor's approval of a very large purchase."""
    return _query_card(spark, folder, settings, Card.MAYOR, DATE_COLUMNS)


def card_20_change_request(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast approval date of the post-export change request."""
    return _query_card(spark, folder, settings, Card.LATE_CHANGE, DATE_AND_URL_COLUMNS)


def card_22_schedule_published(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast date of the purchase's publication in the semi-monthly schedule."""
    return _query_card(spark, folder, settings, Card.SCHEDULE_PUBLISHED, DATE_COLUMNS)


def card_23_notice_published(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the planned date of the tender notice, its actual or forecast date, and the deviation."""
    return _query_card(
        spark,
        folder,
        settings,
        Card.NOTICE_PUBLISHED,
        ("seq", *DATE_COLUMNS, *DEVIATION_COLUMNS),
    )


def card_26_bids_close(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the closing date for bids on a tender."""
    return _query_card(spark, folder, settings, Card.BIDS_CLOSE, DATE_COLUMNS)


def card_27_final_protocol(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast publication date of a tender's final protocol."""
    return _query_card(spark, folder, settings, Card.FINAL_PROTOCOL, DATE_COLUMNS)


def card_29_draft_contract(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast approval date of the draft contract."""
    return _query_card(
        spark, folder, settings, Card.DRAFT_CONTRACT, DATE_AND_URL_COLUMNS
    )


def card_30_contract_signed(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the actual or forecast signing date of the contract."""
    return _query_card(spark, folder, settings, Card.CONTRACT_SIGNED, DATE_COLUMNS)


def card_32_execution(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the planned end date of execution, its actual or forecast date, and the deviation."""
    return _query_card(
        spark,
        folder,
        settings,
        Card.EXECUTION,
        ("seq", *DATE_AND_URL_COLUMNS, *DEVIATION_COLUMNS),
    )


def _query_card(
    spark: SparkSession,
    folder: str,
    settings: Settings,
    card: Card,
    columns: Sequence[str],
) -> DataFrame:
    card_rows = build_card_rows(Tables.from_parquet(spark, folder), settings, [card])
    return card_rows.select("purchase_id", *columns, "error")
