"""Execution checkpoints under the stages of a contract.

The forecast only includes checkpoints directly under a stage or sub-stage of the purchase.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.operators.graph import compute_shortest_depths
from tenderline.operators.hierarchy import get_ids_by_kind, filter_by_kind
from tenderline.operators.skew import (
    find_hot_keys,
    salted_many_to_many_join,
    salted_lookup_join,
)
from tenderline.sources.tables import Tables
from tenderline.vocabulary import CHECKPOINT_TEMPLATE, PAID

MAX_VISIBLE_DEPTH = 2


def build_checkpoint_paths(tables: Tables, keep_repeats: bool = True) -> DataFrame:
    """Return one row per path from a purchase to a checkpoint visible to the forecast.

    `stage_id` is the last stage on the path and `depth` is the number of stages on it. Duplicate
    edges produce duplicate paths unless `keep_repeats` is False.
    """
    hierarchy = tables.hierarchy

    def join_paths(
        upper_paths: DataFrame, lower_paths: DataFrame, join_key: str
    ) -> DataFrame:
        if not keep_repeats:
            upper_paths = upper_paths.distinct()
            lower_paths = lower_paths.distinct()
        return salted_many_to_many_join(
            upper_paths,
            lower_paths,
            join_key,
            hierarchy.hot_children,
            hierarchy.hot_parents,
        )

    direct = hierarchy.to_parents(_get_checkpoints(tables), "checkpoint_id", "stage_id")
    nested = join_paths(
        hierarchy.to_parents(_get_stage_ids(tables), "stage_id", "top_id"),
        direct,
        "stage_id",
    )
    stage_paths = direct.withColumns(
        {"top_id": F.col("stage_id"), "depth": F.lit(1)}
    ).unionByName(nested.withColumn("depth", F.lit(MAX_VISIBLE_DEPTH)))
    paths = join_paths(_get_top_level_stages(tables, "top_id"), stage_paths, "top_id")
    return paths.select(
        "purchase_id", "stage_id", "checkpoint_id", "depth", "plan_date", "fact_date"
    )


def count_checkpoints(tables: Tables) -> DataFrame:
    """Return the distinct and open checkpoint counts and the latest checkpoint dates for every purchase."""
    summary = (
        build_checkpoint_paths(tables, keep_repeats=False)
        .drop("stage_id", "depth")
        .distinct()
        .groupBy("purchase_id")
        .agg(
            F.count("*").alias("checkpoint_count"),
            F.count_if(F.isnull("fact_date")).alias("open_count"),
            F.bool_and(F.isnotnull("fact_date")).alias("is_complete"),
            F.max("fact_date").alias("last_fact_date"),
            F.max("plan_date").alias("last_plan_date"),
        )
    )
    purchase_counts = tables.purchase.select("purchase_id").join(
        summary, "purchase_id", "left"
    )
    return purchase_counts.fillna(
        {"checkpoint_count": 0, "open_count": 0, "is_complete": False}
    )


def aggregate_execution_dates(edges: DataFrame) -> DataFrame:
    """Return `last_plan_date` per `purchase_id`, plus `completed_date` if all checkpoints are complete.

    `edges` is the output of `build_typed_edges`. Duplicate checkpoints affect neither date, so each stage is
    pre-aggregated to one row and rolled up to its parents. Cost scales with the number of edges, not paths.
    """
    stage_edges = edges.where("child_kind = 'stage'").selectExpr(
        "parent_id", "parent_kind", "child_id AS id"
    )
    hot_keys = find_hot_keys(stage_edges, "id")

    def aggregate_by_parent(df: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(column).alias(column)
            for column in ("is_open", "fact_date", "plan_date")
        ]
        return df.groupBy(F.col("parent_id").alias("id")).agg(*max_exprs)

    checkpoint_edges = edges.where(
        "parent_kind = 'stage' AND child_kind = 'checkpoint'"
    )
    direct = aggregate_by_parent(
        checkpoint_edges.withColumn("is_open", F.isnull("fact_date"))
    )
    nested = aggregate_by_parent(
        salted_lookup_join(
            stage_edges.where("parent_kind = 'stage'"), direct, "id", hot=hot_keys
        )
    )
    return aggregate_by_parent(
        salted_lookup_join(stage_edges, direct.unionByName(nested), "id", hot=hot_keys)
    ).select(
        F.col("id").alias("purchase_id"),
        F.when(~F.col("is_open"), F.col("fact_date")).alias("completed_date"),
        F.col("plan_date").alias("last_plan_date"),
    )


def aggregate_stage_trees(tables: Tables) -> DataFrame:
    """Aggregate the stages, checkpoints and payments under each purchase, at any depth.

    `hidden_count` is the number of checkpoints nested too deeply to be included in the forecast.
    """
    hierarchy = tables.hierarchy
    stage_edges = hierarchy.between(
        _get_stage_ids(tables, "node"),
        "node",
        _get_stage_ids(tables, "target"),
        "target",
    )
    seeds = _get_top_level_stages(tables, "node").withColumnRenamed(
        "purchase_id", "origin"
    )
    stage_depths = compute_shortest_depths(seeds, stage_edges).toDF(
        "purchase_id", "stage_id", "depth"
    )
    hot_stages = find_hot_keys(stage_depths, "stage_id")

    payments = (
        tables.financial_value.where(tables.codes.configs.live().named(PAID).contains())
        .groupBy(F.col("activity_id").alias("stage_id"))
        .agg(F.sum("money_value").alias("paid"))
    )
    stage_totals = (
        salted_lookup_join(stage_depths, payments, "stage_id", "left", hot_stages)
        .groupBy("purchase_id")
        .agg(
            F.count("*").alias("stage_count"),
            F.max("depth").cast("int").alias("max_depth"),
            F.sum("paid").alias("paid_total"),
        )
    )
    stage_checkpoints = hierarchy.to_parents(
        _get_checkpoints(tables), "checkpoint_id", "stage_id"
    ).distinct()
    checkpoint_counts = (
        salted_many_to_many_join(
            stage_depths,
            stage_checkpoints,
            "stage_id",
            hot_stages,
            hierarchy.hot_parents,
        )
        .groupBy("purchase_id", "checkpoint_id", "fact_date")
        .agg(F.min("depth").alias("depth"))
        .groupBy("purchase_id")
        .agg(
            F.count("*").alias("checkpoint_count"),
            F.count_if(F.isnull("fact_date")).alias("open_count"),
            F.count_if(F.col("depth") > MAX_VISIBLE_DEPTH).alias("hidden_count"),
        )
    )
    count_columns = ["checkpoint_count", "open_count", "hidden_count"]
    totals = stage_totals.join(checkpoint_counts, "purchase_id", "left").fillna(
        0, count_columns
    )
    return totals.select(
        "purchase_id", "stage_count", "max_depth", *count_columns, "paid_total"
    )


def _get_stage_ids(tables: Tables, id_column: str = "stage_id") -> DataFrame:
    return get_ids_by_kind(tables.activity, "stage", id_column)


def _get_top_level_stages(tables: Tables, id_column: str) -> DataFrame:
    purchases = tables.purchase.select("purchase_id")
    return tables.hierarchy.between(
        purchases, "purchase_id", _get_stage_ids(tables, id_column), id_column
    )


def _get_checkpoints(tables: Tables, id_column: str = "checkpoint_id") -> DataFrame:
    return (
        filter_by_kind(tables.activity, "checkpoint")
        .where(F.col("template_code") == CHECKPOINT_TEMPLATE)
        .select(F.col("activity_id").alias(id_column), "plan_date", "fact_date")
    )
