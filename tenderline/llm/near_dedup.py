"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The remaining SuperMinHash signatures are split into LSH
bands, and documents that agree on a band share a bucket. Every match is verified on the full sets.

Large buckets are not expanded into all pairs. Members are compared with one representative, the hub,
which resolves most buckets of true duplicates in one pass. Buckets that still span several components
come from common passages and pairs just below the threshold. Their documents are rebucketed by prefix
filtering (Xiao et al., 2008), which loses no matches, and compared with more hubs on each pass until
every bucket has one component. This accounts for every match between documents that share a band.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.functions.columns import named
from tenderline.llm.frames import (
    select_id_and_text,
    join_aggregate,
    pack_rows,
    filter_by_id,
)
from tenderline.llm.super_minhash import (
    compute_band_keys,
    compute_set_digests,
    build_shingle_sets,
)
from tenderline.llm.tasks import Columns, map_slices
from tenderline.llm.union_find import find_connected_components
from tenderline.operators.key_sets import KeySet
from tenderline.operators.skew import find_hot_keys, salted_lookup_join
from tenderline.sources.scratch import materialize

HUB_GROWTH_FACTOR = 8
MEMBER_COLUMNS = ("bucket", "doc_id", "n_shingles", "n_shared", "component")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate matching.

    A pair with Jaccard similarity s shares no bucket with probability approximately
    (1 - s ** band_size) ** bands, which by default is one in twenty million at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_size: int = 4

    def is_met(self, n_shared, size, other_size):
        """Check whether sets with `n_shared` common elements meet the threshold. Accepts columns or arrays."""
        return 100 * n_shared >= self.min_percent * (size + other_size - n_shared)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the lowest id in the connected component, and that document is the one kept. Words
    are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as one
    shingle. Rows with a null id, null text or no words never match and are always kept. Duplicate rows
    get the same result. Different texts with the same id are each grouped, and their groups may merge.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    is_comparable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    by_digest = sketches.where(is_comparable).groupBy("digest", "n_shingles")
    distinct_sets = by_digest.agg(
        *named(doc_id=F.min("doc_id"), buckets=F.first("buckets"))
    )
    distinct_sets = materialize(distinct_sets, "sets")

    roots = _resolve_components(distinct_sets, texts, similarity).toDF("doc_id", "root")
    component = F.coalesce("root", "doc_id")
    components = distinct_sets.join(roots, "doc_id", "left").select(
        "digest", component.alias("root")
    )
    doc_digests = sketches.drop("buckets")
    labelled = join_aggregate(doc_digests.where(is_comparable), components, "digest")
    all_docs = labelled.unionByName(
        doc_digests.where(~is_comparable), allowMissingColumns=True
    )
    is_canonical = component.eqNullSafe(F.col("doc_id"))
    return all_docs.select(
        "doc_id", "n_shingles", *named(component_id=component, kept=is_canonical)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, with all columns. An id whose rows are all kept is reduced to one row."""
    by_doc_id = find_near_duplicate_groups(docs, similarity).groupBy("doc_id")
    id_stats = by_doc_id.agg(*named(kept=F.bool_and("kept"), copies=F.count("*")))
    duplicates = materialize(id_stats.where("NOT kept OR copies > 1"), "verdicts")
    unique_docs = filter_by_id(docs, KeySet(duplicates.select("doc_id")).exclude)
    repeated = KeySet(duplicates.where("kept").select("doc_id")).restrict(
        pack_rows(docs, "doc_id"), "doc_id"
    )
    deduped = repeated.groupBy("doc_id").agg(
        F.max_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        buckets = compute_band_keys(sets, similarity.bands, similarity.band_size)
        return (
            batch["doc_id"],
            sets.sizes,
            compute_set_digests(sets),
            buckets.to_lists(),
        )

    return map_slices(
        texts,
        sketch_batch,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _resolve_components(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component `root` of every `node` that is connected to a lower id."""
    roots = sets.sparkSession.range(0).selectExpr("id AS node", "id AS root")
    singletons = sets.withColumns(
        {"component": F.col("doc_id"), "n_shared": F.col("n_shingles")}
    )
    members = _get_unresolved_members(
        singletons.withColumn("bucket", F.explode("buckets"))
    )
    n_hubs = 0
    # Later passes may compare roughly as many pairs as banding produced rows.
    pair_budget = similarity.bands * sets.count()
    while n_outside_main := members.where("NOT is_insider").count():
        n_hubs = (
            max(HUB_GROWTH_FACTOR * n_hubs, pair_budget // n_outside_main)
            if n_hubs
            else 1
        )
        texts = materialize(
            KeySet(members.select("doc_id")).restrict(texts, "doc_id"), "candidates"
        )
        hubs = _select_hubs(members, n_hubs)
        pairs = materialize(_build_hub_pairs(members, hubs, similarity), "pairs")
        edges = materialize(_confirmed(pairs, texts, similarity), "links")
        remaining = members.join(hubs, ["bucket", "doc_id"], "left_anti")
        if not edges.isEmpty():
            roots = find_connected_components(edges.union(roots.select("root", "node")))
            remaining = remaining.join(roots.toDF("doc_id", "root"), "doc_id", "left")
            remaining = remaining.withColumn("component", F.coalesce("root", "doc_id"))
        members = _get_unresolved_members(
            materialize(remaining.select(*MEMBER_COLUMNS), "members")
        )
        if n_hubs == 1:
            members = _get_unresolved_members(
                _rebucket_by_rare_shingles(members, texts, similarity)
            )
    return roots


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component.

    `centrality` is the total size of a document's buckets, and is highest for an original with many
    copies. `is_insider` flags the main component: that of an arbitrary member, so likely the largest.
    """
    members = members.select(*MEMBER_COLUMNS)
    bucket_stats = members.groupBy("bucket").agg(
        _has_multiple_components().alias("is_mixed"),
        F.count("*").alias("company"),
        F.max_by("component", F.hash("doc_id")).alias("main_component"),
    )
    unresolved = join_aggregate(
        members, bucket_stats.where("is_mixed"), "bucket"
    ).select(
        *MEMBER_COLUMNS,
        "company",
        F.sum("company").over(Window.partitionBy("doc_id")).alias("centrality"),
        (F.col("component") == F.col("main_component")).alias("is_insider"),
    )
    return materialize(unresolved, "members")


def _rebucket_by_rare_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket `members` by prefix filtering: one bucket per shingle that could be the rarest in a match.

    Given the rarest shingle two documents share, `n_shared` bounds their overlap: that shingle plus the
    more frequent ones also found in other components. Shingles whose bound rules out a match are skipped.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        row_indices = sets.owners
        labels = batch.drop_columns("text").take(row_indices)
        return sets.values.view(np.int64), sets.sizes[row_indices], *labels.columns

    labelled = members.select("doc_id", "component").distinct().join(texts, "doc_id")
    schema = "bucket bigint, n_shingles bigint, doc_id bigint, component bigint"
    shingles = materialize(map_slices(labelled, explode_shingles, schema), "shingles")
    shingle_stats = shingles.groupBy("bucket").agg(
        *named(
            is_mixed=_has_multiple_components(),
            frequency=F.count("*"),
            fewest_shingles=F.min("n_shingles"),
        )
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), "bucket"
    )
    ranked = join_aggregate(shingles, shingle_stats.where("is_mixed"), "bucket")
    ranked = ranked.withColumn(
        "n_shared", F.least(F.row_number().over(frequency_window), "n_shingles")
    )
    best_match_size = F.greatest("n_shared", "fewest_shingles")
    candidates = ranked.where(
        similarity.is_met(F.col("n_shared"), F.col("n_shingles"), best_match_size)
    )
    return materialize(candidates.select(*MEMBER_COLUMNS), "members")


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")


def _select_hubs(members: DataFrame, n_hubs: int) -> DataFrame:
    """Select the most central member in each of up to `n_hubs` sub-buckets, without sorting the bucket."""
    hash_slot = F.pmod(F.xxhash64("doc_id", F.lit(n_hubs)), F.lit(n_hubs))
    sub_bucket = F.when(F.col("company") <= n_hubs, F.col("doc_id")).otherwise(
        hash_slot
    )
    most_central = F.max(
        F.struct(
            "centrality", "doc_id", "component", "n_shingles", "n_shared", "is_insider"
        )
    )
    hubs = members.groupBy("bucket", sub_bucket).agg(most_central.alias("hub"))
    return materialize(hubs.select("bucket", "hub.*"), "hubs")


def _build_hub_pairs(
    members: DataFrame, hubs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct pairs of a hub and a bucket member from another component that pass the size filter."""
    target_flags = F.when(F.col("is_insider"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    hub_lookup = hubs.select(
        "bucket",
        F.struct("*").alias("hub"),
        F.explode(target_flags).alias("is_insider"),
    )
    joined = salted_lookup_join(members, hub_lookup, ["bucket", "is_insider"]).where(
        "component != hub.component"
    )
    max_shared = F.least("n_shared", "hub.n_shared")
    candidates = joined.where(
        similarity.is_met(max_shared, F.col("n_shingles"), F.col("hub.n_shingles"))
    )
    id_cols = ("doc_id", "hub.doc_id")
    return candidates.select(
        named(a=F.least(*id_cols), b=F.greatest(*id_cols))
    ).distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        left, right = (
            build_shingle_sets(batch[side], similarity.shingle_words)
            for side in ("a_text", "b_text")
        )
        n_shared = np.array(
            [
                len(np.intersect1d(*sets, assume_unique=True))
                for sets in zip(left, right)
            ]
        )
        return (
            batch.select(["a", "b"])
            .filter(similarity.is_met(n_shared, left.sizes, right.sizes))
            .columns
        )

    with_a_text = salted_lookup_join(pairs, texts.toDF("a", "a_text"), "a", row_id="b")
    joined = salted_lookup_join(
        with_a_text,
        texts.toDF("b", "b_text"),
        "b",
        hot=find_hot_keys(pairs, "b"),
        row_id="a",
    )
    return map_slices(joined, verify_pairs, "a bigint, b bigint")
