"""The current state of purchases and requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.codes import CodeBook
from tenderline.functions.columns import named, unprunable_array
from tenderline.vocabulary import CANCELLED_PURCHASE_STATES, StateName


def get_current_states(
    records: DataFrame, codes: CodeBook, key: str = "activity_id"
) -> DataFrame:
    """Return one row per activity that has an `is_last` record with a known state, aliasing its id as `key`.

    If there are several such records, `state_code` comes from the highest id and the `last_records` count
    exposes the conflict. `is_cancelled` and `awaits_classifier` are true if any of those records matches.
    """
    aggregations = {
        "record_id": (F.max("record_id"), "bigint"),
        "state_code": (F.max_by("state_code", "record_id"), "int"),
        "last_records": (F.count("*"), "bigint"),
        "is_cancelled": (
            F.bool_or(codes.is_state(*CANCELLED_PURCHASE_STATES)),
            "boolean",
        ),
        "awaits_classifier": (
            F.bool_or(codes.is_state(StateName.CLASSIFIER_CHECK)),
            "boolean",
        ),
    }
    packed = unprunable_array(
        [agg_expr.cast("bigint") for agg_expr, _ in aggregations.values()]
    )
    unpacked = {
        name: F.get("packed", index).cast(aggregations[name][1])
        for index, name in enumerate(aggregations)
    }
    return (
        records.where("is_last AND activity_id IS NOT NULL")
        .where(codes.states.contains())
        .groupBy(F.col("activity_id").alias(key))
        .agg(packed.alias("packed"))
        .select(key, *named(**unpacked))
    )
