"""Find documents that contain an exact or near-exact copy of a benchmark item.

The benchmark is indexed and broadcast in blocks of bounded size, with one scan of the documents per
block. The search does not shuffle any text. See `cgk` for the matching algorithm.
"""

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import named, zero_if_null
from tenderline.llm.cgk import ItemIndex, MatchTolerance
from tenderline.llm.frames import select_id_and_text, filter_by_id
from tenderline.llm.tasks import Columns, map_slices
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import union_all
from tenderline.sources.scratch import materialize

BLOCK_BYTES = 8 << 20

# Shorter items, such as the answer "True", match clean texts by chance.
MIN_EVIDENCE_WORDS = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per `doc_id` and matched `item_id`, with `item_words` and the closest match's `edits`.

    `benchmark` must have `item_id` and `text` columns. Matching ignores case, punctuation and Unicode
    form, and treats each character as a word in scripts without spaces. Invalid UTF-8 acts as a word
    separator. Every match is verified by exact edit distance. On either side, texts that are null or have
    no words never match. Items are deduplicated by text, keeping the lowest id. Rows with the same
    `doc_id`, including null, count as one document. Texts are searched in full, other columns are ignored,
    and no rows are returned if either input is empty. No minimum item length is applied.

    Args:
        block_bytes: Approximate size of the benchmark text indexed per block. The index is ten times as large.
    """
    items = (
        benchmark.where(F.length("text") > 0)
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
    )
    items = materialize(_repair_utf8(items), "items")
    n_blocks = max(
        1,
        ceil(
            items.agg(zero_if_null(F.sum(F.octet_length("text")))).first()[0]
            / block_bytes
        ),
    )
    block_id = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    texts = _repair_utf8(select_id_and_text(docs))
    block_leaks = [
        _find_leaks_in_block(texts, items.where(block_id == block), tolerance)
        for block in range(n_blocks)
    ]
    agg_exprs = named(edits=F.min("edits"), item_words=F.max("item_words"))
    return union_all(block_leaks).groupBy("doc_id", "item_id").agg(*agg_exprs)


def flag_documents(
    docs: DataFrame, leaks: DataFrame, min_words: int = MIN_EVIDENCE_WORDS
) -> DataFrame:
    """Return the `contaminated` flag, match count `n_items` and closest item for each row of `docs`.

    Items shorter than `min_words` do not count as contamination. They are counted in `n_short_items`, and
    are reported as the closest item only if there is no other match. Ties go to the lowest `item_id`.
    """
    is_short = F.col("item_words") < min_words
    summaries = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        *named(n_items=F.count_if(~is_short), n_short_items=F.count_if(is_short)),
        F.min(F.struct(is_short, "edits", "item_id", "item_words")).alias("closest"),
    )
    flagged = docs.select("doc_id").join(
        summaries, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    )
    n_items = zero_if_null("n_items")
    return flagged.select(
        "doc_id",
        *named(
            contaminated=n_items > 0,
            n_items=n_items,
            n_short_items=zero_if_null("n_short_items"),
        ),
        "closest.item_id",
        "closest.edits",
        "closest.item_words",
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, min_words: int = MIN_EVIDENCE_WORDS
) -> DataFrame:
    """Drop the rows of `docs` that `flag_documents` would mark as contaminated, keeping all columns."""
    significant_leaks = leaks.where(F.col("item_words") >= min_words)
    clean_docs = filter_by_id(docs, KeySet(significant_leaks.select("doc_id")).exclude)
    return (
        clean_docs
        if significant_leaks.where("doc_id IS NULL").isEmpty()
        else clean_docs.where("doc_id IS NOT NULL")
    )


def _repair_utf8(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.make_valid_utf8("text"))


def _find_leaks_in_block(
    texts: DataFrame, block: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    items = block.toArrow().sort_by("text")
    ids, item_texts = (items[name].combine_chunks() for name in ("item_id", "text"))
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (ItemIndex(item_texts, tolerance), ids)
    )

    def search_batch(batch: pa.RecordBatch) -> Columns:
        index, item_ids = broadcast_index.value
        row_indices, item_indices, edits = index.search(batch["text"])
        return (
            batch["doc_id"].take(row_indices),
            item_ids.take(item_indices),
            edits,
            index.items.sizes[item_indices],
        )

    schema = f"doc_id bigint, item_id {dict(block.dtypes)['item_id']}, edits int, item_words int"
    leaks = materialize(
        map_slices(texts, search_batch, schema, slice_bytes=2 << 20), "leaks"
    )
    broadcast_index.destroy()
    return leaks
