"""Helpers for deduplicating, joining, unioning and comparing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one(rows: DataFrame, keys: Sequence[str], rank: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `rank` values. Nulls rank lowest.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    other_columns = [column for column in rows.columns if column not in (*keys, *rank)]
    top_row = F.max(F.struct(*rank, *other_columns))
    return rows.groupBy(*keys).agg(top_row.alias("best")).select(*keys, "best.*")


def join_summaries(rows: DataFrame, key: str, *summaries: DataFrame) -> DataFrame:
    """Left-join `summaries` to `rows` in a single stage. All inputs must have one row per `key`.

    Each aggregate is already partitioned by its key, so a sort-merge join needs no extra shuffle.
    Broadcasting would add a stage per summary and limit downstream work to the few tasks that read `rows`.
    """
    for summary in summaries:
        rows = rows.join(summary.hint("merge"), key, "left")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def find_differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between `before` and `after`. The comparison is null-safe."""
    signed_rows = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    count_diffs = signed_rows.groupBy(*before.columns).agg(
        F.sum("_sign").alias("_sign")
    )
    return count_diffs.where("_sign != 0").drop("_sign")
