"""Export, bidding and price examination summaries from the lot catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.codes import CodeBook
from tenderline.operators.skew import salted_lookup_join
from tenderline.vocabulary import EXAMINATION_CATEGORY, HAS_REMARKS, REMARKS_STATUS


def summarize_lots(lots: DataFrame) -> DataFrame:
    """Aggregate lots to one row per `lot_entity_id`, with counts and the latest dates.

    `last_examination` is the examination with the latest due date. Ties are broken by the highest
    id, then the highest status code.
    """
    examinations = F.array_compact("examinations")
    sort_fields = ("expected_end", "examination_id", "status_code")
    sort_keys = F.transform(
        examinations,
        lambda exam: F.struct([exam[field].alias(field) for field in sort_fields]),
    )
    conclusion_times = F.flatten(F.array_compact("examinations.conclusion_times"))
    return lots.groupBy("lot_entity_id").agg(
        F.count("*").alias("lot_count"),
        F.to_date(F.max("created_at")).alias("export_date"),
        F.to_date(F.max("tender.request_end")).alias("bids_close_date"),
        F.to_date(F.max(F.array_max(conclusion_times))).alias("conclusion_date"),
        F.sum(F.array_size(examinations)).alias("examination_count"),
        F.max(F.array_max(sort_keys)).alias("last_examination"),
    )


def join_lot_summaries(purchases: DataFrame, lots: DataFrame) -> DataFrame:
    """Left-join each purchase to the summary of its lots.

    Purchases may share a lot. Many have none, so those use their own id as the join key to avoid
    null-key skew, and never match a summary.
    """
    join_keys = ["lot_key", "has_lot"]
    has_lot = F.isnotnull("lot_entity_id")
    keyed_purchases = purchases.withColumns(
        {"lot_key": F.coalesce("lot_entity_id", "purchase_id"), "has_lot": has_lot}
    )
    summaries = summarize_lots(lots).where(has_lot).withColumn("has_lot", has_lot)
    keyed_summaries = summaries.withColumnRenamed("lot_entity_id", "lot_key")
    return salted_lookup_join(
        keyed_purchases, keyed_summaries, join_keys, "left", row_id="purchase_id"
    ).drop(*join_keys)


def examination_status_no(codes: CodeBook) -> Column:
    """Return the status number of `last_examination`, or null if it is not an examination status."""
    statuses = codes.examination_statuses.where(
        lambda status: status.category == EXAMINATION_CATEGORY
    )
    return statuses.number("status_no", F.col("last_examination.status_code"))


def examination_indication(codes: CodeBook) -> Column:
    """Return `HAS_REMARKS` if `last_examination` has the remarks status, otherwise null."""
    return F.when(examination_status_no(codes) == REMARKS_STATUS, HAS_REMARKS)
