"""Find the purchases affected by changes to the source tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.dates import to_timestamp_ntz
from tenderline.functions.text import normalize_text
from tenderline.operators.hierarchy import filter_by_kind
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import union_all
from tenderline.operators.skew import salted_lookup_join
from tenderline.sources.tables import Tables

# The deepest descendant that the rules read is a checkpoint under a sub-stage.
DEPENDENCY_DEPTH = 3

# For each (table, id column), the maximum number of edges up to a purchase whose evidence includes the row.
ANCESTOR_DEPTHS = {
    ("activity", "activity_id"): DEPENDENCY_DEPTH,
    ("activity_relation", "parent_id"): DEPENDENCY_DEPTH - 1,
    ("activity_log", "activity_id"): 1,
    ("activity_record", "activity_id"): 1,
    ("request_reviewer", "request_id"): 1,
    ("activity_relation", "child_id"): 0,
    ("financial_value", "activity_id"): 0,
    ("purchase", "purchase_id"): 0,
    ("card_state", "purchase_id"): 0,
}


def changed_since(tables: Tables, since: date) -> DataFrame:
    """Return the purchases changed at or after the date or timestamp `since`, with a flag for each source."""

    def get_latest_changes(
        df: DataFrame, key_col: str, timestamp_col: str
    ) -> DataFrame:
        recent_df = df.where(
            F.isnotnull(key_col) & (F.col(timestamp_col) >= to_timestamp_ntz(since))
        )
        return (
            recent_df.groupBy(key_col)
            .agg(F.max(timestamp_col))
            .toDF("id", "changed_at")
        )

    def propagate_to_parents(changes: DataFrame) -> DataFrame:
        return get_latest_changes(
            tables.hierarchy.to_parents(changes, "id", "parent"), "parent", "changed_at"
        )

    log_changes = [get_latest_changes(tables.activity_log, "activity_id", "logged_at")]
    for _ in range(DEPENDENCY_DEPTH):
        log_changes.append(propagate_to_parents(log_changes[-1]))
    exports = get_latest_changes(tables.lot_export, "lot_entity_id", "created_at").toDF(
        "lot_entity_id", "changed_at"
    )
    exported_purchases = salted_lookup_join(
        tables.purchase, exports, "lot_entity_id", row_id="purchase_id"
    )
    sources = {
        "by_log": union_all(log_changes),
        "by_money": get_latest_changes(
            tables.financial_value, "activity_id", "changed_at"
        ),
        "by_review": propagate_to_parents(
            get_latest_changes(tables.request_reviewer, "request_id", "approved_at")
        ),
        "by_lot": exported_purchases.withColumnRenamed("purchase_id", "id"),
    }
    changes = union_all(
        df.select("id", "changed_at", F.lit(flag).alias("source"))
        for flag, df in sources.items()
    )
    flags = [F.bool_or(F.col("source") == flag).alias(flag) for flag in sources]
    return (
        changes.groupBy(F.col("id").alias("purchase_id"))
        .agg(*flags, F.max("changed_at").alias("last_change_at"))
        .join(tables.purchase.select("purchase_id"), "purchase_id")
    )


def ids_changed_since(tables: Tables, dated: Tables, since: date) -> DataFrame:
    """Return candidate ids as `purchase_id`. Those that are purchases match `changed_since` exactly.

    Only an id and a timestamp column are read from the `dated` tables. Related edges and lots are
    looked up in `tables`, so with extracts neither they nor the purchases are scanned.
    """

    def get_changed_ids(table_name: str, key_col: str, timestamp_col: str) -> DataFrame:
        return (
            dated[table_name]
            .where(F.col(timestamp_col) >= to_timestamp_ntz(since))
            .select(key_col)
            .toDF("purchase_id")
        )

    ids = get_changed_ids("activity_log", "activity_id", "logged_at")
    for _ in range(DEPENDENCY_DEPTH - 1):
        ids = _add_parent_ids(tables, ids)
    ids = _add_parent_ids(
        tables,
        ids.union(get_changed_ids("request_reviewer", "request_id", "approved_at")),
    )
    lot_ids = KeySet(get_changed_ids("lot_export", "lot_entity_id", "created_at"))
    exported_purchases = tables.find("purchase", "lot_entity_id", lot_ids).select(
        "purchase_id"
    )
    return union_all(
        [
            ids,
            exported_purchases,
            get_changed_ids("financial_value", "activity_id", "changed_at"),
        ]
    )


def touched_by(tables: Tables, log: DataFrame) -> DataFrame:
    """Return the activity ids in `log` and their direct parents as `purchase_id`."""
    return _add_parent_ids(tables, log.select("activity_id"))


def find_affected_purchase_ids(
    tables: Tables, diffs: Mapping[str, DataFrame], max_depth: int = DEPENDENCY_DEPTH
) -> DataFrame:
    """Return, as `purchase_id`, a superset of the ids of purchases whose evidence `diffs` can affect.

    `diffs` maps each table to its inserted and deleted rows; an update is one of each. Traversing the
    current edges is sufficient, because the highest deleted edge of a removed path is still reachable.
    `max_depth` limits the upward traversal when the rows are known to affect only nearer purchases.
    """

    def lookup_ids(
        table_name: str, key_col: str, keys: DataFrame, id_col: str
    ) -> DataFrame:
        return tables.find(table_name, key_col, KeySet(keys)).select(
            F.col(id_col).alias("purchase_id")
        )

    depths = {
        source: min(depth, max_depth)
        for source, depth in ANCESTOR_DEPTHS.items()
        if source[0] in diffs
    }
    candidates = []
    for level in range(max_depth, -1, -1):
        sources = [source for source, depth in depths.items() if depth == level]
        candidates += [
            diffs[table_name].select(F.col(id_col).alias("purchase_id"))
            for table_name, id_col in sources
        ]
        if candidates and level:
            candidates = [_add_parent_ids(tables, union_all(candidates))]
    if "activity" in diffs:
        schedule_ids = filter_by_kind(diffs["activity"], "schedule").select(
            "activity_id"
        )
        candidates.append(
            lookup_ids("activity_relation", "parent_id", schedule_ids, "child_id")
        )
    if "lot_export" in diffs:
        lot_ids = diffs["lot_export"].select("lot_entity_id")
        candidates.append(
            lookup_ids("purchase", "lot_entity_id", lot_ids, "purchase_id")
        )
    if "user_account" in diffs:
        accounts = diffs["user_account"].select(normalize_text("account"))
        candidates.append(
            lookup_ids("activity_log", "account", accounts, "activity_id")
        )
    return union_all(candidates)


def _add_parent_ids(tables: Tables, ids: DataFrame) -> DataFrame:
    child_ids = KeySet(ids)
    parent_ids = tables.find("activity_relation", "child_id", child_ids).select(
        "parent_id"
    )
    return child_ids.keys.union(parent_ids).toDF("purchase_id")
