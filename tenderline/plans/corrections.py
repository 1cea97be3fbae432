"""Reconcile the history with source inserts, updates and deletes when there is no change feed."""

from pyspark.sql import DataFrame

from tenderline.plans.extracts import Extracts, compute_fingerprint
from tenderline.plans.refresh import RunResult, run_once, build_run_rows
from tenderline.settings import Settings
from tenderline.sources.history_store import HistorySnapshot, HistoryStore
from tenderline.sources.tables import Tables


def reconcile(
    tables: Tables,
    settings: Settings,
    store: HistoryStore,
    run_id: str,
    extracts: Extracts | None = None,
) -> RunResult:
    """Append the same rows to `store` as a full refresh, recomputing only purchases that may have changed.

    The `extracts`, by default those in the store's directory, identify the rows of any table that changed
    since the last call, regardless of their dates, and the purchases they affect. Purchases that other jobs
    have since added versions to are also recomputed. The first call, or a change to the run date, calendar,
    dictionary or settings, recomputes every purchase.

    The reconciliation checkpoint is committed atomically with the versions. After a failure at any point,
    the next call neither skips nor duplicates rows, whether or not it reuses this `run_id`.
    """
    extracts = extracts or Extracts.of(store)

    def build_incremental_rows(history: HistorySnapshot) -> DataFrame:
        inputs = extracts.catch_up(
            tables.replace(forecast_history=history.base).reopened(), settings
        )
        rule_params = (
            settings.today,
            settings.link_prefix,
            settings.first_schedule_year,
            inputs.calendar,
        )
        fingerprint = compute_fingerprint(inputs.edition, *rule_params)
        checkpoint = history.notes.get("reconciled")
        affected_ids = None
        if checkpoint and checkpoint["basis"] == fingerprint:
            appended_ids = history.added(checkpoint["history_commit"]).select(
                "purchase_id"
            )
            affected_ids = inputs.reached_since(checkpoint["extracts_commit"]).union(
                appended_ids
            )
        new_checkpoint = {
            "basis": fingerprint,
            "extracts_commit": inputs.commit_no,
            "history_commit": history.commit_no + 1,
        }
        history.notes["reconciled"] = new_checkpoint
        return build_run_rows(inputs, settings, history, affected_ids)

    return run_once(store, run_id, build_incremental_rows)
