"""Reports on forecasts, the workflow and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tenderline.analytics import (
    approvals,
    families,
    forecasts,
    quality,
    sketches,
    workflow,
)
from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.settings import Settings
from tenderline.sources.scratch import scratch_path
from tenderline.sources.tables import Tables


def load_inputs(
    spark: SparkSession, folder: str, catalog_folder: str | None = None
) -> DataFrame:
    """Validate the schemas of the main tables and the lot catalog, and profile their contents."""
    return quality.profile_inputs(
        Tables.from_parquet(spark, folder, catalog_folder).validate()
    )


def evidence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report all missing or conflicting evidence that can block or distort a forecast, not just the first issue."""
    return quality.find_evidence_issues(Tables.from_parquet(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count foreign key violations and quarantine the orphaned rows."""
    tables = Tables.from_parquet(spark, folder)
    return quality.check_foreign_keys(
        tables, scratch_path(spark, "quarantine"), "orphans"
    )


def committee_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report the externally supplied committee dates and the large purchases that are missing them."""
    return forecasts.compute_committee_coverage(Tables.from_parquet(spark, folder))


def plan_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored notice and execution dates with each purchase's current plan."""
    return forecasts.compute_plan_deviations(Tables.from_parquet(spark, folder))


def milestone_load(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and total value of purchases due to reach each milestone in each upcoming week."""
    return forecasts.compute_weekly_load(
        Tables.from_parquet(spark, folder), settings.today
    )


def delay_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate late tender notices and their value by budget holder and procurement method, with subtotals."""
    return forecasts.summarize_late_notices(Tables.from_parquet(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate all stored forecasts against the subsequent actuals, by card and horizon."""
    return forecasts.compute_forecast_accuracy(
        Tables.from_parquet(spark, folder).forecast_history
    )


def forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often and by how much each milestone's forecast has changed across versions."""
    return forecasts.compute_forecast_drift(
        Tables.from_parquet(spark, folder).forecast_history
    )


def learned_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each budget holder's observed lead times with the fixed lead times in the rules."""
    return forecasts.compute_observed_lead_times(Tables.from_parquet(spark, folder))


def state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the state log into validity intervals for point-in-time queries."""
    return workflow.build_state_intervals(
        Tables.from_parquet(spark, folder).activity_log
    )


def state_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the working days purchases spend in each state, by budget holder, to identify bottlenecks."""
    return workflow.compute_dwell_times(Tables.from_parquet(spark, folder))


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the observed transitions between each pair of states for purchases and requests."""
    return workflow.count_transitions(Tables.from_parquet(spark, folder))


def daily_backlog(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the backlog of purchases in each state at the end of every working day."""
    return workflow.compute_daily_backlog(
        Tables.from_parquet(spark, folder), settings.today
    )


def process_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the paths that purchases take through the workflow, and report the rework on each."""
    return workflow.rank_process_variants(Tables.from_parquet(spark, folder))


def expected_remaining_days(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the days from each purchase state to a terminal state, based on observed transitions and rework."""
    return workflow.estimate_remaining_days(Tables.from_parquet(spark, folder))


def reviewer_workload(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each user's pending reviews, overdue reviews and working days overdue."""
    return approvals.compute_reviewer_workload(
        Tables.from_parquet(spark, folder), settings.today
    )


def approval_survival(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the probability that a request is still undecided after N days, accounting for open requests."""
    return approvals.compute_survival_curves(
        Tables.from_parquet(spark, folder), settings.today
    )


def purchase_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group purchases that are connected by follow-ups, shared requests or shared lots."""
    return families.assign_purchase_families(Tables.from_parquet(spark, folder))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the hours from creation to each state, per month."""
    return sketches.compute_lead_time_quantiles(Tables.from_parquet(spark, folder))


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily approximate distinct counts of activities and accounts over a rolling 30-day window."""
    return sketches.compute_rolling_active_counts(
        Tables.from_parquet(spark, folder).activity_log
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter activities and accounts in the log, which trigger repeated refreshes."""
    return sketches.find_heavy_hitters(Tables.from_parquet(spark, folder).activity_log)
