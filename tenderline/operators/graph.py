"""Graph algorithms implemented as iterative joins. Each iteration is materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import named
from tenderline.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_many_to_many_join,
    salted_lookup_join,
)
from tenderline.sources.scratch import materialize, materialize_all

MAX_SHORTCUT_LENGTH = 2**30


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum id in its component as `root`. Root nodes are omitted.

    `edges` is undirected, with endpoint columns `a` and `b`. Uses the alternating large-star and
    small-star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and a chain of length n converges in about log(n) iterations.
    """
    oriented_edges = edges.where("a != b").select(
        named(node=F.greatest("a", "b"), root=F.least("a", "b"))
    )
    edges = materialize(oriented_edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_run_star_contraction(edges), "links")
    return edges


def compute_shortest_depths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the shortest path length, as `depth`, from each `origin` to every reachable `node`.

    `seeds` contains the nodes one hop from an `origin`. `edges` contains the remaining edges from `node`
    to `target` and may have cycles. Each iteration expands the frontier: the nodes whose depth just
    improved. It also follows shortcuts from all reached nodes. Each node has at most one incoming shortcut,
    and shortcuts double in length every iteration (pointer jumping), so deep trees converge quickly.
    """
    one_hop = F.lit(1).cast("bigint")
    seeds, edges = materialize_all(
        seeds=seeds.distinct().withColumn("depth", one_hop),
        steps=edges.where("node != target").distinct().withColumn("length", one_hop),
    )
    # Most seeds have no outgoing edges, so exclude those from the iterations.
    active_seeds = salted_lookup_join(
        seeds, edges.select("node").distinct(), "node", "left_semi", row_id="origin"
    )
    shortcuts = edges.groupBy("target", "length").agg(F.min("node").alias("node"))
    edge_hot_keys = find_hot_keys(edges, "node")
    reached = active_seeds
    candidates = _expand_frontier(
        active_seeds, edges, find_hot_keys(seeds, "node"), edge_hot_keys
    )
    while True:
        reached, shortcuts = materialize_all(
            reached=_merge_min_depths(reached, candidates),
            shortcuts=_double_shortcuts(shortcuts),
        )
        frontier = reached.where("is_closer")
        if frontier.isEmpty():
            break
        reached_hot_keys = find_hot_keys(reached, "node")
        shortcut_candidates = _expand_frontier(
            reached, shortcuts, reached_hot_keys, find_hot_keys(shortcuts, "node")
        )
        candidates = _expand_frontier(
            frontier, edges, reached_hot_keys, edge_hot_keys
        ).unionByName(shortcut_candidates)
    candidates = seeds.unionByName(reached.drop("is_closer"))
    return candidates.groupBy("origin", "node").agg(F.min("depth").alias("depth"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named(lowest=F.min("neighbour"), degree=F.count("*")))
    )
    return nodes.where("lowest < node AND degree > 1").isEmpty()


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Link each node's higher (large-star), then lower (small-star) neighbours to its neighbourhood minimum."""
    adjacency = _symmetrize_edges(edges)
    hot_keys = find_hot_keys(adjacency, "node")
    min_ids = adjacency.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("lowest")
    )
    large_star = salted_lookup_join(
        adjacency.where("neighbour > node"), min_ids, "node", hot=hot_keys
    )
    large_star = large_star.select("neighbour", "lowest").toDF("node", "root")

    min_ids = large_star.groupBy("node").agg(F.min("root").alias("lowest"))
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        salted_lookup_join(large_star, min_ids, "node", hot=hot_keys)
        .select(source, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _expand_frontier(
    frontier: DataFrame,
    edges: DataFrame,
    frontier_hot_keys: HotKeys,
    edge_hot_keys: HotKeys,
) -> DataFrame:
    joined = salted_many_to_many_join(
        frontier, edges, "node", frontier_hot_keys, edge_hot_keys
    )
    return joined.select(
        "origin", *named(node=F.col("target"), depth=F.col("depth") + F.col("length"))
    )


def _merge_min_depths(reached: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge `candidates` into `reached`, keeping the minimum depth and flagging new or improved rows."""
    known_depths = reached.select(
        "origin", "node", "depth", F.col("depth").alias("known_depth")
    )
    return (
        known_depths.unionByName(candidates, allowMissingColumns=True)
        .groupBy("origin", "node")
        .agg(
            *named(
                depth=F.min("depth"),
                is_closer=~F.min("depth").eqNullSafe(F.min("known_depth")),
            )
        )
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    predecessors = shortcuts.select("node", "target").toDF("start", "node")
    joined = salted_lookup_join(
        shortcuts.where(F.col("length") < MAX_SHORTCUT_LENGTH), predecessors, "node"
    )
    doubled = joined.where("start != target")
    return doubled.select("start", "target", 2 * F.col("length")).toDF(
        "node", "target", "length"
    )
