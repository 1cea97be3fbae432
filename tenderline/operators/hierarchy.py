"""Untyped parent-child edges between activities. An endpoint's type depends on what it is joined to."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.text import normalize_text, matches_any
from tenderline.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from tenderline.vocabulary import CHECKPOINT_TEMPLATE


class Hierarchy:
    """Joins along the edges of `activity_relation`. Hot keys are detected once and salted.

    The `parents` and `children` arguments must have one row per id, in the column named by
    `parent_key` or `child_key`. Duplicate edges produce duplicate rows.
    """

    def __init__(self, relation: DataFrame):
        self._edges = relation.where("parent_id IS NOT NULL AND child_id IS NOT NULL")

    @cached_property
    def hot_parents(self) -> HotKeys:
        """Hot `parent_id` keys: activities with a very high out-degree."""
        return find_hot_keys(self._edges, "parent_id")

    @cached_property
    def hot_children(self) -> HotKeys:
        """Hot `child_id` keys: activities with a very high in-degree."""
        return find_hot_keys(self._edges, "child_id")

    def to_parents(
        self, children: DataFrame, child_key: str, parent_key: str
    ) -> DataFrame:
        """Return one row of `children` per incoming edge, with the parent id as `parent_key`."""
        return salted_lookup_join(
            self._named(parent_key, child_key),
            children,
            child_key,
            hot=self.hot_children.on(child_key),
        )

    def to_children(
        self, parents: DataFrame, parent_key: str, child_key: str
    ) -> DataFrame:
        """Return one row of `parents` per outgoing edge, with the child id as `child_key`."""
        return salted_lookup_join(
            self._named(parent_key, child_key),
            parents,
            parent_key,
            hot=self.hot_parents.on(parent_key),
        )

    def between(
        self, parents: DataFrame, parent_key: str, children: DataFrame, child_key: str
    ) -> DataFrame:
        """Return one row per edge from `parents` to `children`, with the columns of both."""
        edges = self.to_parents(children, child_key, parent_key)
        return salted_lookup_join(
            edges, parents, parent_key, hot=self.hot_parents.on(parent_key)
        )

    def _named(self, parent_key: str, child_key: str) -> DataFrame:
        return self._edges.withColumnsRenamed(
            {"parent_id": parent_key, "child_id": child_key}
        )


def build_typed_edges(
    relation: DataFrame, activity: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the edges used by the rules, with the kinds of both endpoints, in a single scan of `relation`.

    Keeps edges from a schedule (with its `schedule_end`), to a request or a stage, and from a stage to an
    execution checkpoint (with its dates). Any other endpoint has a null kind. Both joins read their inputs
    directly from a shuffle, so adaptive query execution handles skew without an extra scan for hot keys.

    `extra_columns` from `activity` are included for both endpoints, as `parent_<name>` and `child_<name>`.
    """

    def get_endpoint_columns(prefix: str) -> list[Column]:
        return [
            normalize_text("kind").alias(f"{prefix}_kind"),
            *(F.col(name).alias(f"{prefix}_{name}") for name in extra_columns),
        ]

    is_relevant = matches_any("kind", "request", "stage") | (
        F.col("template_code") == CHECKPOINT_TEMPLATE
    )
    children = filter_by_kind(activity, "request", "stage", "checkpoint").where(
        is_relevant
    )
    children = children.select(
        "activity_id", *get_endpoint_columns("child"), "plan_date", "fact_date"
    )
    parents = filter_by_kind(activity, "schedule", "stage")
    parents = parents.select(
        "activity_id", *get_endpoint_columns("parent"), "schedule_end"
    )
    return (
        relation.where("parent_id IS NOT NULL AND child_id IS NOT NULL")
        .join(children.withColumnRenamed("activity_id", "child_id"), "child_id", "left")
        .join(
            parents.withColumnRenamed("activity_id", "parent_id"), "parent_id", "left"
        )
        .where(
            "parent_kind = 'schedule' OR child_kind IN ('request', 'stage') "
            "OR parent_kind = 'stage' AND child_kind = 'checkpoint'"
        )
    )


def filter_by_kind(activity: DataFrame, *kinds: str) -> DataFrame:
    """Return the activities whose kind is in `kinds`."""
    return activity.where(matches_any("kind", *kinds))


def get_ids_by_kind(activity: DataFrame, kind: str, id_column: str) -> DataFrame:
    """Return the ids of activities of the given `kind`, as a single column named by `id_column`."""
    return filter_by_kind(activity, kind).select("activity_id").toDF(id_column)
