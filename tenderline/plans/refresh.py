"""Recompute timelines and append the changes to the history."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import constant_array, named, zero_if_null
from tenderline.functions.text import normalize_text
from tenderline.operators.history import VALUES, current_rows, has_same_values
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import union_all
from tenderline.operators.skew import is_small
from tenderline.plans.evidence import gather
from tenderline.plans.extracts import ExtractedTables, Extracts
from tenderline.plans.narrowing import prune_to_purchase_ids
from tenderline.plans.stored import get_stored_row
from tenderline.plans.timeline import (
    ERROR_MESSAGES,
    STATUS_COLUMNS,
    case_files,
    entries,
    add_outcomes,
)
from tenderline.settings import Settings
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.history_store import (
    HistorySnapshot,
    HistoryStore,
    SnapshotTransform,
)
from tenderline.sources.scratch import materialize_all
from tenderline.sources.tables import Tables
from tenderline.vocabulary import Error, Reason, Status

DEFAULT_ERROR_MESSAGE = "The forecast could not be made"


class ForecastError(RuntimeError):
    """Raised when purchases in a run have failed. The attributes describe the failure with the lowest purchase id."""

    def __init__(
        self,
        failure_count: int,
        purchase_id: int | None,
        card_id: int | None,
        error: str,
        message: str | None = None,
    ):
        subject = "unknown code" if purchase_id is None else f"purchase {purchase_id}"
        super().__init__(
            f"{failure_count} failed; first {subject}: {message or DEFAULT_ERROR_MESSAGE}"
        )
        self.failures = failure_count
        self.purchase_id = purchase_id
        self.card_id = card_id
        self.error = error


@dataclass(frozen=True)
class RunResult:
    """The output that a run committed to the store.

    Attributes:
        status: One row per purchase.
        appended: The rows appended to the history.
        explained: The versions that the run created, each with its `reason` and the `old_date` it replaces.
    """

    status: DataFrame
    appended: DataFrame
    explained: DataFrame

    def summary(self) -> DataFrame:
        """Count the purchases and appended rows by status and error."""
        totals = named(purchases=F.count("*"), rows_appended=F.sum("rows_appended"))
        return (
            self.status.groupBy("status", "error")
            .agg(*totals)
            .orderBy("status", "error")
        )

    def raise_on_error(self) -> "RunResult":
        """Raise a single `ForecastError` if any purchase has an error. Committed rows are not rolled back."""
        first_failure = F.min(F.struct("purchase_id", "card_id", "error", "message"))
        failure_count, failure = (
            self.status.where("error IS NOT NULL")
            .agg(F.count("*"), first_failure)
            .first()
        )
        if failure_count:
            raise ForecastError(failure_count, *failure)
        return self


def refresh(
    tables: Tables,
    settings: Settings,
    store: HistoryStore,
    run_id: str,
    purchase_ids: DataFrame | Callable[[Tables], DataFrame] | None = None,
    extracts: Extracts | None = None,
) -> RunResult:
    """Refresh all purchases, or those in `purchase_ids`, against the history in `store`.

    Runs are idempotent by `run_id`: reusing an id retries an interrupted run or reads back a completed
    one. A purchase with invalid data is reported in the status and does not block other purchases.

    Args:
        purchase_ids: A DataFrame with a `purchase_id` column, or a function that builds one from the run's inputs.
        extracts: Enables incremental reads for recurring jobs. The run sees a snapshot of the input files
            taken when it starts, and reads only what has changed since the previous run.
    """

    def compute_run(history: HistorySnapshot) -> DataFrame:
        inputs = resolve_inputs(tables, settings, history, extracts)
        selected_ids = purchase_ids(inputs) if callable(purchase_ids) else purchase_ids
        return build_run_rows(inputs, settings, history, selected_ids)

    return run_once(store, run_id, compute_run)


def refresh_codes(
    tables: Tables,
    settings: Settings,
    store: HistoryStore,
    run_id: str,
    codes: str | Iterable[str] | DataFrame,
    extracts: Extracts | None = None,
) -> RunResult:
    """Refresh the purchases identified by one code, several codes, or the `code` column of a DataFrame.

    The status covers every normalized code, with 'not_found' for codes that match no purchase. Its
    `return_code` is 0 on success and -1 on error.
    """
    if not isinstance(codes, DataFrame):
        code_array = constant_array(
            [codes] if isinstance(codes, str) else codes, "string"
        )
        codes = tables.spark.range(1, numPartitions=1).select(
            F.explode(code_array).alias("code")
        )
    requested_codes = KeySet(codes.select(normalize_text("code").alias("code")))

    def find_purchase_ids(inputs: Tables) -> DataFrame:
        return inputs.find("activity", "code", requested_codes).select(
            F.col("activity_id").alias("purchase_id")
        )

    result = refresh(tables, settings, store, run_id, find_purchase_ids, extracts)
    matched = result.status.withColumn("code", normalize_text("code"))
    not_found_values = {
        "status": Status.NOT_FOUND,
        "error": Error.NOT_FOUND,
        "message": ERROR_MESSAGES[Error.NOT_FOUND],
        "rows_made": 0,
        "rows_appended": 0,
    }
    unmatched = requested_codes.keys.toDF("code").join(
        matched.select("code").distinct(), "code", "left_anti"
    )
    unmatched = unmatched.withColumns(
        {name: F.lit(value) for name, value in not_found_values.items()}
    )
    statuses = matched.unionByName(unmatched, allowMissingColumns=True)
    return_code = F.when(F.isnull("error"), 0).otherwise(-1)
    return replace(result, status=statuses.withColumn("return_code", return_code))


def refresh_days(
    tables: Tables,
    settings: Settings,
    store: HistoryStore,
    days: Iterable[date],
    extracts: Extracts | None = None,
) -> DataFrame:
    """Refresh once for each of `days`, in order, and return the appended rows with `run_date`.

    Each day builds on the history written by the previous one. Completed days are skipped. The evidence
    and the current rows of the base history are computed once and shared by the remaining days.
    """

    @cache
    def load_shared_inputs() -> list[DataFrame]:
        inputs = resolve_inputs(tables, settings, store.snapshot(), extracts)
        if isinstance(inputs, ExtractedTables):
            return [inputs.evidence(), inputs.stored()]
        return materialize_all(
            evidence=gather(inputs, settings),
            base=current_rows(inputs.forecast_history),
        )

    def refresh_day(day: date) -> DataFrame:
        def compute_run(history: HistorySnapshot) -> DataFrame:
            evidence, base = load_shared_inputs()
            inputs = tables.replace(forecast_history=history.contenders(base=base))
            purchases = case_files(
                inputs, replace(settings, today=day), evidence, whole_rows=True
            )
            return refreshed(purchases, entries(inputs, settings))

        appended = run_once(store, day.isoformat(), compute_run).appended
        return appended.select(F.lit(day).alias("run_date"), "*")

    return union_all([refresh_day(day) for day in sorted(set(days))])


def run_once(
    store: HistoryStore, run_id: str, compute_run: SnapshotTransform
) -> RunResult:
    """Commit the output of `compute_run`, unless `store` already has `run_id`, and read back the result."""
    run, appended = store.record_run(run_id, compute_run)
    status = run.select(
        *STATUS_COLUMNS, F.size("versions").cast("bigint").alias("rows_appended")
    )
    return RunResult(status, appended, run.select("purchase_id", F.inline("versions")))


def resolve_inputs(
    tables: Tables,
    settings: Settings,
    history: HistorySnapshot,
    extracts: Extracts | None,
) -> Tables:
    """Return the input tables for a run. Extracts are only worth using if the log is large and file-backed."""
    inputs = tables.replace(forecast_history=history.base)
    if extracts is None:
        return inputs
    inputs = inputs.reopened()
    use_extracts = inputs.location("activity_log") and not is_small(inputs.activity_log)
    return extracts.catch_up(inputs, settings) if use_extracts else inputs


def load_stored_cases(
    inputs: Tables,
    settings: Settings,
    history: HistorySnapshot,
    selected_ids: DataFrame | None = None,
) -> DataFrame:
    """Load the `case_files`, with full history rows, for all purchases or for those in `selected_ids`."""
    purchase_ids = (
        None if selected_ids is None else KeySet(selected_ids.select("purchase_id"))
    )
    if isinstance(inputs, ExtractedTables):
        evidence = inputs.evidence(purchase_ids)
        base = inputs.stored(purchase_ids)
    elif purchase_ids is None:
        evidence = gather(inputs, settings)
        base = inputs.forecast_history
    else:
        evidence = gather(prune_to_purchase_ids(inputs, purchase_ids), settings)
        base = inputs.find("forecast_history", "purchase_id", purchase_ids)
    inputs_with_history = inputs.replace(
        forecast_history=history.contenders(purchase_ids, base)
    )
    return case_files(inputs_with_history, settings, evidence, whole_rows=True)


def build_run_rows(
    inputs: Tables,
    settings: Settings,
    history: HistorySnapshot,
    selected_ids: DataFrame | None = None,
) -> DataFrame:
    """Build the rows that a refresh records for the purchases returned by `load_stored_cases`."""
    tasks = (lambda: load_stored_cases(inputs, settings, history, selected_ids)), (
        lambda: entries(inputs, settings)
    )
    return refreshed(*run_concurrently(inputs.spark, *tasks))


def refreshed(
    purchases: DataFrame,
    timeline_entries: Column,
    earlier_versions: Column | None = None,
) -> DataFrame:
    """Return the status of each `load_stored_cases` row and the versions that its entries add to the history."""
    versions = (
        _changes()
        if earlier_versions is None
        else F.concat(earlier_versions, _changes())
    )
    run_columns = named(
        created_at=F.col("today").cast("timestamp_ntz"), versions=versions
    )
    return add_outcomes(purchases, timeline_entries).select(
        *STATUS_COLUMNS, *run_columns
    )


def _changes() -> Column:
    """Return the `timeline` entries that are new or differ from the history, with their version numbers.

    The comparison happens within each purchase's row, so the history is read only once. A series
    gets two entries in one run when a plan is followed by its revision. The second entry determines
    whether both are kept or both are skipped.
    """

    def build_comparison(entry: Column, index: Column) -> Column:
        def is_same_series(other: Column) -> Column:
            return (other.card_id == entry.card_id) & (
                other.date_type == entry.date_type
            )

        previous_entry = F.get("timeline", index - 1)
        next_entry = F.get("timeline", index + 1)
        return F.struct(
            entry.alias("entry"),
            F.when(is_same_series(next_entry), next_entry)
            .otherwise(entry)
            .alias("last_entry"),
            F.when(is_same_series(previous_entry), 2).otherwise(1).alias("step"),
            get_stored_row(entry.card_id, entry.date_type).alias("old"),
        )

    def build_version(change: Column) -> Column:
        entry = change.entry
        version_no = F.try_add(zero_if_null(change.old.version_no), change.step)
        key_fields = named(
            card_id=entry.card_id, date_type=entry.date_type, version_no=version_no
        )
        audit_fields = named(
            reason=F.lit(Reason.REFRESHED), old_date=change.old.estimated_date
        )
        return F.struct(
            *key_fields,
            *(entry[column].alias(column) for column in VALUES),
            *audit_fields,
        )

    comparisons = F.transform("timeline", build_comparison)
    return F.transform(
        F.filter(comparisons, lambda row: ~has_same_values(row.last_entry, row.old)),
        build_version,
    )
