"""Pair each document with the next one by id, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.functions.columns import constant_array
from tenderline.llm.frames import select_id_and_text

BLOCKS_PER_PARTITION = 32
MAX_BLOCKS = 1 << 19


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and the next row's text as `next_text`, in id order and wrapping at the end.

    Ids are range-partitioned into blocks, and each block's first row is replicated to the previous block,
    so the texts are shuffled only once. Rows with the same id are ordered by text. Rows with a null id
    get a null `next_text` and are never used as another row's neighbour.
    """
    texts = select_id_and_text(docs)
    texts_with_id = texts.where("doc_id IS NOT NULL")
    boundaries = _sample_block_boundaries(texts_with_id.select("doc_id"))
    starts = constant_array(boundaries, "bigint")
    block = F.col("own_block")
    prev_block = F.when(block == 0, len(boundaries) - 1).otherwise(block - 1)
    targets = F.when(
        F.col("doc_id") == F.get(starts, block), F.array(block, prev_block)
    ).otherwise(F.array(block))
    block_window = Window.partitionBy("block").orderBy("is_guest", "doc_id", "text")
    return (
        texts_with_id.withColumn(
            "own_block", _find_block_index(starts, len(boundaries))
        )
        .select("doc_id", "text", F.posexplode(targets).alias("is_guest", "block"))
        .withColumn("next_text", F.lead("text").over(block_window))
        .where("is_guest = 0")
        .select("doc_id", "text", "next_text")
        .unionByName(texts.where("doc_id IS NULL"), allowMissingColumns=True)
    )


def _sample_block_boundaries(ids: DataFrame) -> list[int]:
    """Return the minimum id and a bounded, hash-based sample of ids. These only affect partitioning."""
    n_rows, min_id = ids.agg(F.count("*"), F.min("doc_id")).first()
    n_partitions = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = min(MAX_BLOCKS, BLOCKS_PER_PARTITION * n_partitions)
    sampled_rows = (
        ids.where(F.xxhash64("doc_id") % (n_rows // n_blocks + 1) == 0)
        .distinct()
        .take(2 * n_blocks)
    )
    return sorted({min_id or 0, *(doc_id for (doc_id,) in sampled_rows)})


def _find_block_index(boundaries: Column, count: int) -> Column:
    """Binary search the sorted `boundaries` for the index of the last value <= `doc_id`."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step) <= F.col("doc_id"), index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(count.bit_length()))]
    return F.aggregate(constant_array(steps, "int"), F.lit(0), advance)
