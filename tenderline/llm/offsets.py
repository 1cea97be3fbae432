"""Compute running totals over a whole table without a single-partition sort."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderline.sources.scratch import materialize

OFFSET_BLOCKS = 1 << 16
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_offsets(
    df: DataFrame, weight: Column, order_by: Sequence[str], group: Column, groups: int
) -> DataFrame:
    """Add an `offset` column holding the exclusive prefix sum of `weight` within each group.

    `group` is an index from 0 to `groups` - 1. Rows are in a pseudorandom order determined only by their
    `order_by` columns. Sums are computed in hash-partitioned blocks, so no task processes a whole group,
    and the driver collects only one total for each of a fixed number of blocks.
    """
    blocks_per_group = max(1, OFFSET_BLOCKS // groups)
    blocked = df.withColumn(
        "block",
        group * blocks_per_group
        + F.pmod(F.xxhash64(*order_by), F.lit(blocks_per_group)),
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = blocked.withColumn(
        "offset", F.sum(weight).over(running_window) - weight
    )
    with releasing_shuffles(df.sparkSession):
        local_offsets = materialize(prefix_sums, "offsets", compression="zstd")

    block_totals = (
        local_offsets.groupBy("block").agg(F.sum(weight).alias("total")).toArrow()
    )
    block_ids = block_totals["block"].to_numpy()
    totals = np.zeros((groups, blocks_per_group), np.int64)
    totals.flat[block_ids] = block_totals["total"].to_numpy()
    block_starts = pa.table(
        {
            "block": block_ids,
            "block_start": (totals.cumsum(axis=1) - totals).flat[block_ids],
        }
    )
    joined = local_offsets.join(
        F.broadcast(df.sparkSession.createDataFrame(block_starts)), "block"
    )
    return joined.withColumn("offset", F.col("block_start") + F.col("offset")).drop(
        "block", "block_start"
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up shuffle files as soon as each write in this context finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
