"""Approximate aggregations over the full activity log using fixed-size, mergeable sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import named
from tenderline.functions.text import normalize_text
from tenderline.operators.events import find_hot_activities, get_listed_state_entries
from tenderline.operators.skew import salted_lookup_join
from tenderline.sources.tables import Tables

# These give a 0.1% rank error on quantiles and a 0.8% standard error on distinct counts.
QUANTILE_ACCURACY = 1_000
HLL_BITS = 14

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
MERGE_GROUPS = 256
MICROSECONDS_PER_HOUR = 3_600_000_000


def compute_lead_time_quantiles(tables: Tables) -> DataFrame:
    """Compute approximate quantiles of the hours from activity creation to each state, per month."""
    entries = get_listed_state_entries(tables.activity_log, tables.codes.states.codes)
    creation_times = tables.activity.where("created_at IS NOT NULL").select(
        "activity_id", "created_at"
    )
    hours = (
        F.timestamp_diff("MICROSECOND", "created_at", "logged_at")
        / MICROSECONDS_PER_HOUR
    )
    quantiles = F.approx_percentile(hours, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        salted_lookup_join(
            entries.distinct(),
            creation_times,
            "activity_id",
            hot=find_hot_activities(tables.activity_log),
        )
        .groupBy(
            "state_code", F.trunc(F.to_date("logged_at"), "month").alias("log_month")
        )
        .agg(
            F.count("*").alias("entries"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def compute_rolling_active_counts(log: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct activities and accounts over a rolling window ending on each logged date.

    The log is aggregated into daily HyperLogLog sketches, so only the sketches are exploded across windows.
    """

    def estimate_distinct(sketch_column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_column, True))

    # Hash the account so that empty strings are counted; the sketch would otherwise skip them.
    account_hash = F.when(F.isnotnull("account"), F.xxhash64(normalize_text("account")))
    return (
        log.where("logged_at IS NOT NULL")
        .groupBy(F.to_date("logged_at").alias("day"))
        .agg(
            F.hll_sketch_agg("activity_id", HLL_BITS).alias("activities"),
            F.hll_sketch_agg(account_hash, HLL_BITS).alias("accounts"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))))
        .groupBy(F.date_add("day", "age").alias("log_date"))
        .agg(
            estimate_distinct("activities").alias("active_activities"),
            estimate_distinct("accounts").alias("active_accounts"),
            (F.min("age") == 0).alias("was_logged"),
        )
        .where("was_logged")
        .drop("was_logged")
    )


def find_heavy_hitters(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find activities and accounts with at least `min_share` of log rows, excluding any below half that.

    A single scan builds a frequent-items sketch per task, with error below a quarter of `min_share`.
    Sketches are merged in two stages so that no single task has to merge all of them.
    """
    max_items_tracked = F.lit(ceil(16 / min_share))
    top_k = F.lit(ceil(2 / min_share))
    keys = {
        "activity": F.col("activity_id").cast("string"),
        "account": normalize_text("account"),
    }
    sketches = {
        name: F.call_function("approx_top_k_accumulate", key, max_items_tracked)
        for name, key in keys.items()
    }
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        log.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(*named(log_rows=F.count("*"), **sketches))
        .unpivot("log_rows", list(keys), "dimension", "sketch")
        .groupBy("dimension")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "items"
            ),
        )
        .select(
            "dimension",
            "log_rows",
            F.inline_outer("items").alias("hot_key", "est_rows"),
        )
        .where(
            F.isnotnull("hot_key")
            & (F.col("est_rows") >= F.col("log_rows") * min_share * 0.75)
        )
        .drop("log_rows")
    )
