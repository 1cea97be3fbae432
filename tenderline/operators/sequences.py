"""Skew-tolerant lag, lead and row numbering over ordered sequences of any length.

A window sorts all rows of a key in one task, which fails when one purchase accounts for a third of
the log. Non-skewed keys still use a plain window, while hot keys are range-partitioned into blocks.
Each block is windowed independently, then corrected with boundary rows and a row number offset.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.operators.skew import HotKeys, find_hot_keys
from tenderline.sources.scratch import materialize

ColumnNames = Sequence[str]


@dataclass(frozen=True)
class Sequencer:
    """Applies window functions per key in ascending `order`, nulls first, over `blocks` range partitions if set."""

    keys: ColumnNames
    order: ColumnNames
    blocks: int | None = None

    def within(self, *columns: str) -> "Sequencer":
        """Return a sequencer with `columns` added to its partition keys."""
        return replace(self, keys=[*self.keys, *columns])

    def walk(
        self,
        df: DataFrame,
        previous: ColumnNames = (),
        following: ColumnNames = (),
        position: str | None = None,
    ) -> DataFrame:
        """Add the requested lag, lead and row number columns.

        Args:
            previous: Columns to copy from the previous row into the struct `previous`, which is
                null on the first row of a sequence.
            following: Columns to copy from the next row into the struct `following`, which is
                null on the last row of a sequence.
            position: Name of the output column for the 1-based row number within a sequence.
        """
        window = Window.partitionBy(
            *(["_block"] if self.blocks else self.keys)
        ).orderBy(*self.order)
        window_columns: dict[str, Column] = {}
        if previous:
            window_columns["previous"] = F.lag(F.struct(*previous)).over(window)
        if following:
            window_columns["following"] = F.lead(F.struct(*following)).over(window)
        if position:
            window_columns[position] = F.row_number().over(window).cast("bigint")
        if not self.blocks:
            return df.withColumns(window_columns)

        partitioned_df = self._cut(df)
        boundaries = self._beyond_blocks(
            partitioned_df, previous or self.order, following or self.order
        )
        # Safe to broadcast: one row per block and hot key, and both counts are capped.
        windowed_df = partitioned_df.withColumns(window_columns).join(
            F.broadcast(boundaries), "_block"
        )
        if previous:
            windowed_df = windowed_df.withColumn(
                "previous", F.coalesce("previous", "_before")
            )
        if following:
            windowed_df = windowed_df.withColumn(
                "following", F.coalesce("following", "_after")
            )
        if position:
            windowed_df = windowed_df.withColumn(
                position, F.col(position) + F.col("_offset")
            )
        return windowed_df.drop(*boundaries.columns)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Range-partition rows into labeled blocks. Range bounds are sampled, so materialize to keep them stable."""
        with_tiebreaker = df.withColumn("_tie", F.spark_partition_id())
        partitioned_df = with_tiebreaker.repartitionByRange(
            self.blocks, *self.keys, *self.order, "_tie"
        )
        block_id = F.struct(*self.keys, F.spark_partition_id().alias("_number"))
        return materialize(
            partitioned_df.select(*df.columns, block_id.alias("_block")), "blocks"
        )

    def _beyond_blocks(
        self, partitioned_df: DataFrame, previous: ColumnNames, following: ColumnNames
    ) -> DataFrame:
        """Return each block's preceding row, following row and row offset within its key."""
        block_summaries = partitioned_df.groupBy("_block").agg(
            F.count("*").alias("size"),
            F.min_by(F.struct(*following), F.struct(*self.order)).alias("head"),
            F.max_by(F.struct(*previous), F.struct(*self.order)).alias("tail"),
        )
        window = Window.partitionBy([f"_block.{key}" for key in self.keys]).orderBy(
            "_block._number"
        )
        return block_summaries.select(
            "_block",
            F.lag("tail").over(window).alias("_before"),
            F.lead("head").over(window).alias("_after"),
            (F.sum("size").over(window) - F.col("size")).alias("_offset"),
        )


def apply_in_sequence(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    transform: Callable[[DataFrame, Sequencer], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply `transform` separately to non-skewed and hot keys, each with its own sequencer, and union the results.

    `transform` may call `walk` and filter several times; non-skewed keys are still shuffled only once.
    """
    hot = find_hot_keys(df, *keys) if hot is None else hot
    if not hot:
        return transform(df, Sequencer(keys, order))
    non_skewed_df = transform(df.where(~hot.is_hot), Sequencer(keys, order))
    skewed_df = transform(
        df.where(hot.is_hot), Sequencer(keys, order, sum(hot.pieces.values()))
    )
    return non_skewed_df.unionByName(skewed_df)


def add_previous_row(
    df: DataFrame,
    keys: ColumnNames,
    order: ColumnNames,
    columns: ColumnNames,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the struct `previous` with `columns` from the previous row, or null on each key's first row."""
    return apply_in_sequence(
        df,
        keys,
        order,
        lambda subset, sequencer: sequencer.walk(subset, previous=columns),
        hot,
    )
