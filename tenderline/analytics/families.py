"""Group related purchases into families that should be planned together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import named
from tenderline.operators.graph import connected_components
from tenderline.operators.hierarchy import get_ids_by_kind
from tenderline.operators.relational import union_all
from tenderline.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from tenderline.sources.tables import Tables


def assign_purchase_families(tables: Tables) -> DataFrame:
    """Assign each purchase to a family: its connected component over follow-up, request and lot links.

    `family_id` is the lowest purchase id in the family and `family_end` is its latest planned execution date.
    """
    hierarchy = tables.hierarchy
    purchase_ids = tables.purchase.select("purchase_id")
    request_ids = get_ids_by_kind(tables.activity, "request", "request_id")
    purchase_requests = hierarchy.between(
        purchase_ids, "purchase_id", request_ids, "request_id"
    )
    purchases_with_lot = tables.purchase.where("lot_entity_id IS NOT NULL")
    edge_dfs = [
        hierarchy.between(purchase_ids.toDF("a"), "a", purchase_ids.toDF("b"), "b"),
        _build_star_edges(
            purchase_requests, "request_id", hierarchy.hot_children.on("request_id")
        ),
        _build_star_edges(purchases_with_lot, "lot_entity_id"),
    ]
    components = connected_components(union_all(edge_dfs)).toDF("purchase_id", "root")
    members = tables.purchase.join(components, "purchase_id", "left").select(
        "purchase_id",
        F.coalesce("root", "purchase_id").alias("family_id"),
        "execution_date",
    )
    family_stats = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"), F.max("execution_date").alias("family_end")
    )
    enriched_df = salted_lookup_join(
        members,
        family_stats,
        "family_id",
        hot=find_hot_keys(components, "root").on("family_id"),
    )
    return enriched_df.select("purchase_id", "family_id", "family_size", "family_end")


def _build_star_edges(
    purchases: DataFrame, key: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Link purchases that share a `key` to the group's lowest purchase id, avoiding all-pairs edges."""
    id_bounds = purchases.groupBy(key).agg(
        *named(first=F.min("purchase_id"), last=F.max("purchase_id"))
    )
    joined_df = salted_lookup_join(
        purchases, id_bounds.where("first != last"), key, hot=hot_keys
    )
    return joined_df.select("purchase_id", "first").toDF("a", "b")
