"""Data quality checks on the extracted tables, for diagnosing failed or misleading forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import (
    constant_array,
    holds,
    named,
    typed_null,
    zero_if_null,
)
from tenderline.functions.log import enters_state, is_state_change, sets_flag
from tenderline.functions.purchases import ends_in_contract, is_single_supplier
from tenderline.functions.text import matches_any
from tenderline.operators.hierarchy import filter_by_kind
from tenderline.operators.relational import union_all
from tenderline.operators.skew import salted_lookup_join
from tenderline.operators.states import get_current_states
from tenderline.sources.schemas import SCHEMAS, get_source_database
from tenderline.sources.scratch import materialize
from tenderline.sources.sinks import AppendTable
from tenderline.sources.tables import Tables
from tenderline.vocabulary import PUBLICATION_FLAG, State, StateName

# Maps each foreign key column to the column it references.
FOREIGN_KEYS = {
    "purchase.purchase_id": "activity.activity_id",
    "activity_relation.parent_id": "activity.activity_id",
    "activity_relation.child_id": "activity.activity_id",
    "activity_record.activity_id": "activity.activity_id",
    "activity_log.activity_id": "activity.activity_id",
    "financial_value.activity_id": "activity.activity_id",
    "request_reviewer.request_id": "activity.activity_id",
    "forecast_history.purchase_id": "purchase.purchase_id",
    "request_reviewer.user_id": "user_account.user_id",
    "purchase.lot_entity_id": "lot_export.lot_entity_id",
}

ORPHAN_COLUMNS = {"reference": "string", "missing_id": "bigint", "row_json": "string"}
LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def profile_inputs(tables: Tables) -> DataFrame:
    """Return one row per input table with its source and counts of rows, keys and non-live rows."""

    def profile_table(name: str) -> DataFrame:
        key = next(iter(SCHEMAS[name]))
        is_live = holds(~F.col("is_deleted"))
        non_live_count = (
            F.count_if(~is_live)
            if "is_deleted" in SCHEMAS[name]
            else typed_null("bigint")
        )
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit(get_source_database(name)).alias("source"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(key)).alias("null_keys"),
            F.count_distinct(key).alias("distinct_keys"),
            non_live_count.alias("not_live"),
        )

    return union_all(map(profile_table, SCHEMAS))


def find_evidence_issues(tables: Tables) -> DataFrame:
    """Report missing or inconsistent source data, with one row per activity and `finding`."""
    last_record_counts = (
        tables.activity_record.where("is_last").groupBy("activity_id").count()
    )
    activities = (
        tables.purchase.withColumn("activity_id", F.col("purchase_id"))
        .join(
            filter_by_kind(tables.activity, "purchase", "request"),
            "activity_id",
            "full",
        )
        .join(
            get_current_states(tables.activity_record, tables.codes),
            "activity_id",
            "left",
        )
        .join(last_record_counts, "activity_id", "left")
        .join(_summarize_logged_progress(tables.activity_log), "activity_id", "left")
    )
    is_purchase = F.isnotnull("purchase_id")
    is_in_workflow = F.isnotnull("kind")
    is_agreed = matches_any("kind", "request") & tables.codes.is_state(StateName.AGREED)
    has_state = tables.codes.has_state()
    has_state_mismatch = F.isnotnull("last_change") & ~F.equal_null(
        "last_change.code", "state_code"
    )
    checks = {
        "plan_flag_without_event": F.col("is_approved_plan") & ~holds("was_published"),
        "no_notice_plan": is_purchase & ~is_single_supplier() & F.isnull("limit_date"),
        "no_execution_plan": ends_in_contract() & F.isnull("execution_date"),
        "agreed_without_event": is_agreed & ~holds("was_agreed"),
        "no_state": is_in_workflow & ~has_state,
        "several_last": is_in_workflow & (F.col("count") > 1),
        "log_disagrees": is_in_workflow & has_state & has_state_mismatch,
    }
    findings = F.array([F.when(condition, name) for name, condition in checks.items()])
    return activities.select("activity_id", F.explode(findings).alias("finding")).where(
        "finding IS NOT NULL"
    )


def check_foreign_keys(
    tables: Tables, quarantine_path: str, batch_id: str
) -> DataFrame:
    """Count orphaned values for each foreign key and quarantine the affected rows.

    Tables are first aggregated to counts per key value, so only those with orphans are read in full.
    Each quarantined row is stored as JSON, along with the `reference` it violates.
    """
    match_counts = materialize(
        union_all(
            _count_foreign_key_matches(tables, foreign_key)
            for foreign_key in FOREIGN_KEYS
        ),
        "tally",
    )
    is_orphan = F.isnotnull("missing_id")
    row_count = F.col("row_count")

    def get_orphan_rows(foreign_key: str) -> DataFrame:
        table, column = foreign_key.split(".")
        missing_ids = match_counts.where(
            (F.col("reference") == foreign_key) & is_orphan
        ).select("missing_id")
        return salted_lookup_join(
            tables[table], missing_ids.toDF(column), column, "left_semi"
        ).select(
            F.lit(foreign_key).alias("reference"),
            F.col(column).alias("missing_id"),
            F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS).alias("row_json"),
        )

    if (
        violated_keys := match_counts.where(is_orphan)
        .select("reference")
        .distinct()
        .take(len(FOREIGN_KEYS))
    ):
        quarantine = AppendTable(
            tables.spark, quarantine_path, ORPHAN_COLUMNS, ["reference"]
        )
        quarantine.append(
            batch_id,
            union_all(get_orphan_rows(foreign_key) for (foreign_key,) in violated_keys),
        )

    foreign_key_names = F.explode(constant_array(FOREIGN_KEYS, "string")).alias(
        "reference"
    )
    return (
        match_counts.unionByName(
            tables.spark.range(1, numPartitions=1).select(foreign_key_names),
            allowMissingColumns=True,
        )
        .groupBy("reference")
        .agg(
            zero_if_null(F.sum(row_count)).alias("row_count"),
            zero_if_null(F.sum(F.when(F.col("is_null"), row_count))).alias("null_rows"),
            zero_if_null(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count("missing_id").alias("orphan_ids"),
        )
    )


def _summarize_logged_progress(log: DataFrame) -> DataFrame:
    """Return whether each activity was logged as published or agreed, and its last logged state `code`."""
    is_published = sets_flag(PUBLICATION_FLAG)
    is_transition = is_state_change()
    parsed_value = F.col("new_value").try_cast("int")
    state_code = F.when(
        parsed_value.cast("string") == F.rtrim("new_value"), parsed_value
    )
    return (
        log.where(F.isnotnull("logged_at") & (is_transition | is_published))
        .groupBy("activity_id")
        .agg(
            F.bool_or(is_published).alias("was_published"),
            F.bool_or(enters_state(State.AGREED)).alias("was_agreed"),
            F.max(
                F.when(
                    is_transition,
                    F.struct("logged_at", "log_id", state_code.alias("code")),
                )
            ).alias("last_change"),
        )
    )


def _count_foreign_key_matches(tables: Tables, foreign_key: str) -> DataFrame:
    """Return row counts for a foreign key: one for nulls, one for matches and one per missing id."""
    table, column = foreign_key.split(".")
    parent_table, parent_key = FOREIGN_KEYS[foreign_key].split(".")
    parent_ids = tables[parent_table].select(parent_key).distinct().toDF("known_id")
    missing_id = F.when(F.isnull("known_id"), F.col("id"))
    return (
        tables[table]
        .groupBy(F.col(column).alias("id"))
        .count()
        .join(parent_ids, F.col("id") == F.col("known_id"), "left")
        .groupBy(
            named(
                reference=F.lit(foreign_key),
                is_null=F.isnull("id"),
                missing_id=missing_id,
            )
        )
        .agg(F.sum("count").alias("row_count"))
    )
