"""Prune the input tables to the rows needed to compute evidence for a subset of purchases."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tenderline.operators.changes import DEPENDENCY_DEPTH
from tenderline.operators.events import filter_approval_events
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import union_all
from tenderline.operators.skew import is_small
from tenderline.plans.evidence import (
    ALL_DEPENDENCIES,
    TablesWithEvidence,
    Dependency,
    Source,
    get_dependency_depth,
    get_source_table_names,
)
from tenderline.sources.concurrency import map_concurrently
from tenderline.sources.scratch import materialize, materialize_all
from tenderline.sources.tables import Tables

# Above this fraction of all purchases, pruning costs more than it saves.
MAX_NARROWED_SHARE = 0.5


def prune_to_purchase_ids(
    tables: Tables,
    purchase_ids: KeySet,
    dependencies: Collection[Dependency] = ALL_DEPENDENCIES,
) -> Tables:
    """Prune `tables` to the purchases in `purchase_ids`, preserving their evidence for `dependencies`."""
    purchases = tables.find("purchase", "purchase_id", purchase_ids)
    if isinstance(tables, TablesWithEvidence) and dependencies == ALL_DEPENDENCIES:
        # The evidence is already computed, so filter it directly instead of pruning its source tables.
        evidence = purchase_ids.restrict(tables.evidence, "purchase_id")
        return TablesWithEvidence(
            tables.replace(purchase=purchases), tables.rights, evidence
        )
    return prune_to_purchases(tables, purchases, dependencies)


def prune_to_purchases(
    tables: Tables,
    purchases: DataFrame,
    dependencies: Collection[Dependency] = ALL_DEPENDENCIES,
) -> Tables:
    """Prune `tables` to the given rows of `purchase`, preserving their evidence for `dependencies`.

    If the purchases depend on few enough activities, each source table of `dependencies` is filtered to
    those activities before any shuffle. Otherwise, or if the tables are too small to justify traversing
    the hierarchy, they are aggregated unpruned, as in a full run.
    """
    unpruned = tables.replace(purchase=purchases)
    source_names = get_source_table_names(tables, dependencies)
    if get_dependency_depth(dependencies) and all(
        is_small(tables[name]) for name in source_names
    ):
        return unpruned
    purchases = materialize(purchases, "purchases")
    purchase_ids = KeySet(purchases.select("purchase_id"))
    if (
        not purchase_ids.is_listed
        and purchase_ids.size > MAX_NARROWED_SHARE * tables.purchase.count()
    ):
        return unpruned

    levels = [purchase_ids]
    edges = (
        [tables.find("activity_relation", "child_id", purchase_ids)]
        if Source.SCHEDULE in dependencies
        else []
    )
    for _ in range(get_dependency_depth(dependencies)):
        if not levels[-1].is_narrow:
            return unpruned
        edges.append(
            materialize(
                tables.find("activity_relation", "parent_id", levels[-1]), "edges"
            )
        )
        if len(levels) < DEPENDENCY_DEPTH:
            levels.append(KeySet(edges[-1].select("child_id")))

    pruned, purchase_and_child_ids, related_ids = (
        {"purchase": purchases},
        purchase_ids,
        purchase_ids,
    )
    if edges:
        pruned["activity_relation"] = materialize(union_all(edges).distinct(), "edges")
        endpoint_ids = pruned["activity_relation"].selectExpr(
            "stack(2, parent_id, child_id)"
        )
        key_dfs = [
            union_all(level.keys for level in levels[:2]),
            endpoint_ids.union(purchase_ids.keys),
        ]
        purchase_and_child_ids, related_ids = map_concurrently(
            tables.spark, KeySet, key_dfs
        )
    if not related_ids.is_narrow:
        return unpruned

    lookups = {
        "activity": lambda: ("activity_id", related_ids),
        "activity_record": lambda: ("activity_id", purchase_and_child_ids),
        "activity_log": lambda: ("activity_id", purchase_and_child_ids),
        "financial_value": lambda: ("activity_id", purchase_ids),
        "request_reviewer": lambda: ("request_id", levels[1]),
        "lot_export": lambda: (
            "lot_entity_id",
            KeySet(purchases.select("lot_entity_id")),
        ),
        "card_state": lambda: ("purchase_id", purchase_ids),
    }
    filtered = {
        name: tables.find(name, *lookup())
        for name, lookup in lookups.items()
        if name in source_names
    }
    pruned.update(zip(filtered, materialize_all(**filtered)))
    if "user_account" in source_names and not is_small(tables.user_account):
        approvers = KeySet(
            filter_approval_events(pruned["activity_log"]).select("account")
        )
        pruned["user_account"] = materialize(
            tables.find("user_account", "account", approvers), "users"
        )
    return tables.replace(**pruned)
