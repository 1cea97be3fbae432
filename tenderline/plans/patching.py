"""Recompute only the evidence columns that a change can affect, and reuse the rest of each purchase's row.

Most changes between refreshes are log rows, states, reviews and amounts for existing activities. Each of
those tables feeds only a few evidence columns. A new log row therefore costs one lookup in the log and one
in the evidence, and none in the stages, checkpoints, financial values or lots of its purchase.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tenderline.operators.changes import find_affected_purchase_ids
from tenderline.operators.events import Event
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import union_all
from tenderline.plans.evidence import (
    DEPENDENCIES_BY_TABLE,
    Dependency,
    Source,
    get_dependency_depth,
    gather,
)
from tenderline.plans.narrowing import (
    MAX_NARROWED_SHARE,
    prune_to_purchase_ids,
    prune_to_purchases,
)
from tenderline.settings import Settings
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.schemas import SCHEMAS
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables

# These tables determine which rows of the other tables belong to a purchase.
STRUCTURAL_TABLES = ("purchase", "activity", "activity_relation")


def recompute_affected_evidence(
    tables: Tables,
    settings: Settings,
    changes: Mapping[str, DataFrame],
    load_previous: Callable[[KeySet], DataFrame],
) -> DataFrame | None:
    """Return the updated `gather` output for the purchases affected by `changes`, or None if no id is affected.

    Args:
        tables: The input tables with the changes already applied.
        changes: The inserted and deleted rows, keyed by table name.
        load_previous: Looks up the evidence of the given purchases from before the changes.
    """
    structural_changes = {
        name: rows for name, rows in changes.items() if name in STRUCTURAL_TABLES
    }
    other_changes = {
        name: rows for name, rows in changes.items() if name not in STRUCTURAL_TABLES
    }
    dependencies = get_affected_dependencies(other_changes)
    if structural_changes.keys() == {"purchase"}:
        affected_ids = KeySet(
            find_affected_purchase_ids(
                tables, changes, get_dependency_depth(dependencies)
            )
        )
        if not affected_ids.size:
            return None
        if _has_one_evidence_row_each(
            tables, affected_ids, previous := load_previous(affected_ids)
        ):
            # Apart from its own columns, updating a purchase can change only which lots belong to it.
            dependencies.add(Source.LOTS)
            return _overlay_columns(
                previous,
                gather(
                    prune_to_purchase_ids(tables, affected_ids, dependencies),
                    settings,
                    dependencies,
                ),
            )

    rebuild_ids = (
        KeySet(find_affected_purchase_ids(tables, structural_changes))
        if structural_changes
        else None
    )
    patch_ids = None
    if dependencies:
        ids = find_affected_purchase_ids(
            tables, other_changes, get_dependency_depth(dependencies)
        )
        patch_ids = KeySet(
            rebuild_ids.exclude(ids, "purchase_id") if rebuild_ids else ids
        )
    if (
        rebuild_ids
        and not rebuild_ids.is_listed
        and get_dependency_depth(dependencies)
        and _exceeds_pruning_threshold(tables, patch_ids)
    ):
        # A patch this large would aggregate the largest tables in full, and the rebuild would scan them again.
        return gather(
            prune_to_purchase_ids(
                tables, KeySet(rebuild_ids.keys.union(patch_ids.keys))
            ),
            settings,
        )

    def rebuild_rows() -> DataFrame | None:
        return (
            gather(prune_to_purchase_ids(tables, rebuild_ids), settings)
            if rebuild_ids and rebuild_ids.size
            else None
        )

    def patch_rows() -> DataFrame | None:
        return (
            _patch_evidence(tables, settings, load_previous(patch_ids), dependencies)
            if patch_ids and patch_ids.size
            else None
        )

    results = [
        rows
        for rows in run_concurrently(tables.spark, rebuild_rows, patch_rows)
        if rows is not None
    ]
    return union_all(results) if results else None


def get_affected_dependencies(changes: Mapping[str, DataFrame]) -> set[Dependency]:
    """Return the dependencies that `changes` can affect. In the log, only `AGREED` events affect requests."""

    def get_table_dependencies(name: str, rows: DataFrame) -> frozenset[Dependency]:
        if rows.isEmpty():
            return frozenset()
        if (
            name == "activity_log"
            and rows.where(Event.AGREED.value.condition()).isEmpty()
        ):
            return frozenset(Event)
        return DEPENDENCIES_BY_TABLE[name]

    return {
        dependency
        for name, rows in changes.items()
        for dependency in get_table_dependencies(name, rows)
    }


def _exceeds_pruning_threshold(tables: Tables, ids: KeySet) -> bool:
    purchase_ids = KeySet(
        tables.find("purchase", "purchase_id", ids).select("purchase_id")
    )
    return (
        not purchase_ids.is_listed
        and purchase_ids.size > MAX_NARROWED_SHARE * tables.purchase.count()
    )


def _has_one_evidence_row_each(
    tables: Tables, ids: KeySet, evidence: DataFrame
) -> bool:
    """Return whether every purchase in `ids` has exactly one `evidence` row to patch."""
    single_row_ids = evidence.groupBy("purchase_id").count().where("count = 1")
    return (
        tables.find("purchase", "purchase_id", ids)
        .join(single_row_ids, "purchase_id", "left_anti")
        .isEmpty()
    )


def _patch_evidence(
    tables: Tables,
    settings: Settings,
    previous: DataFrame,
    dependencies: set[Dependency],
) -> DataFrame:
    previous = materialize(previous, "evidence")
    updates = gather(
        prune_to_purchases(tables, previous.select(*SCHEMAS["purchase"]), dependencies),
        settings,
        dependencies,
    )
    return _overlay_columns(previous, updates)


def _overlay_columns(previous: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = previous.drop(*updates.drop("purchase_id").columns)
    return updates.join(unchanged, "purchase_id").select(previous.columns)
