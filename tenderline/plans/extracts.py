"""Incrementally maintained extracts of the input tables, so that each refresh processes only what has changed.

    input files --> copies, sorted by id --> one evidence row, and the current history rows, per purchase

A sync compares file listings, ingests new files into the copies and retracts files that were modified or
deleted. The changed rows are mapped to the purchases they can affect, and only the affected evidence is
recomputed, reading just the relevant pages of the copies. A refresh then reads no input table at all: a full
refresh scans two narrow tables, and a partial refresh looks up its purchases by key.
"""

from datetime import timedelta
from hashlib import sha256
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderline.functions.text import normalize_text
from tenderline.operators.events import (
    EVENT_COLUMNS,
    Event,
    filter_approval_events,
    filter_candidate_events,
)
from tenderline.operators.history import (
    CURRENT_COLUMNS,
    SERIES_KEY,
    VERSION_ORDER,
    current_rows,
    has_milestone_key,
)
from tenderline.operators.key_sets import KeySet
from tenderline.operators.relational import pick_one, union_all
from tenderline.plans.evidence import Request, gather
from tenderline.plans.patching import recompute_affected_evidence
from tenderline.settings import Settings
from tenderline.sources.commits import CommitLog, PendingCommit, Snapshot, Table
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.copies import Copy, Difference, sync_copies, is_up_to_date
from tenderline.sources.history_store import HistoryStore
from tenderline.sources.scratch import scratch_scope
from tenderline.sources.tables import Tables


def _extract_latest_events(log: DataFrame) -> DataFrame:
    return (
        filter_candidate_events(log)
        .groupBy("origin", *EVENT_COLUMNS)
        .agg(F.max("logged_at").alias("logged_at"))
    )


def _extract_approvers(events: DataFrame) -> DataFrame:
    return (
        filter_approval_events(events)
        .select("origin", "account", "activity_id")
        .distinct()
    )


def _extract_codes(activity: DataFrame) -> DataFrame:
    return activity.select(
        "origin", normalize_text("code").alias("code"), "activity_id"
    ).dropna()


def _extract_versions(history: DataFrame) -> DataFrame:
    return history.where(has_milestone_key()).select("origin", *CURRENT_COLUMNS)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    # Put origin last: sorting is fastest with a high-cardinality leading column, and origin is constant per file.
    return pick_one(versions, [*SERIES_KEY, "origin"], VERSION_ORDER).select(
        versions.columns
    )


def _edges(relation: DataFrame) -> DataFrame:
    return relation.dropna().distinct()


EDGES = Copy("activity_relation", "parent_id", _edges)
LOGGED_EVENTS = Copy("activity_log", "activity_id", _extract_latest_events)

# The first copy of each table holds everything the rules read from it. Later copies are secondary indexes to ids.
COPIES = (
    Copy("purchase", "purchase_id"),
    Copy(
        "purchase",
        "lot_entity_id",
        lambda rows: rows.select("origin", "lot_entity_id", "purchase_id"),
    ),
    Copy("activity", "activity_id"),
    Copy("activity", "code", _extract_codes),
    EDGES,
    Copy("activity_relation", "child_id", made_from=EDGES),
    Copy("activity_record", "activity_id", lambda rows: rows.where("is_last")),
    LOGGED_EVENTS,
    Copy("activity_log", "account", _extract_approvers, made_from=LOGGED_EVENTS),
    Copy("financial_value", "activity_id"),
    Copy("request_reviewer", "request_id", lambda rows: rows.drop("user_id")),
    Copy("lot_export", "lot_entity_id"),
    Copy(
        "user_account",
        "account",
        lambda rows: rows.withColumn("account", normalize_text("account")),
    ),
    Copy("forecast_history", "purchase_id", _extract_versions, _get_latest_versions),
    Copy("card_state", "purchase_id"),
)


def _get_latest_commit_rows(rows: DataFrame) -> DataFrame:
    """Return each purchase's rows from the latest commit that recomputed it."""
    last_commit = F.max("commit_no").over(Window.partitionBy("purchase_id"))
    return (
        rows.withColumn("last_commit", last_commit)
        .where("commit_no = last_commit")
        .drop("last_commit")
    )


EVIDENCE_TABLE = Table(
    "evidence", "purchase_id", combine=_get_latest_commit_rows, page_rows=200
)
STORED_TABLE = Table("stored", "purchase_id", combine=_get_latest_commit_rows)


class ExtractedTables(Tables):
    """A snapshot of the extracted input tables as of `commit_no`, limited to the data that the rules read."""

    def __init__(self, snapshot: Snapshot, source_tables: Tables):
        self.commit_no = snapshot.manifest.commit_no
        self.edition = snapshot.manifest.notes.get("edition")
        self._snapshot = snapshot

        def read_table(name: str) -> DataFrame:
            copy = next((copy for copy in COPIES if copy.source == name), None)
            return copy.read(snapshot).drop("origin") if copy else source_tables[name]

        overrides = (
            {}
            if source_tables.card_state is None
            else {"card_state": read_table("card_state")}
        )
        super().__init__(source_tables.spark, read_table, given=overrides)
        self._indexes = {"code_list": source_tables.codes}

    def find(self, name: str, column: str, keys: KeySet) -> DataFrame:
        return Copy(name, column).read(self._snapshot, keys).drop("origin")

    def evidence(self, purchase_ids: KeySet | None = None) -> DataFrame:
        """Return the precomputed output of `gather`, optionally filtered to `purchase_ids`."""
        return _read_derived_table(self._snapshot, EVIDENCE_TABLE, purchase_ids)

    def stored(self, purchase_ids: KeySet | None = None) -> DataFrame:
        """Return the current rows of `forecast_history`, optionally filtered to `purchase_ids`."""
        return _read_derived_table(self._snapshot, STORED_TABLE, purchase_ids)

    def reached_since(self, commit_no: int) -> DataFrame:
        """Return the `purchase_id`s potentially affected by changes after `commit_no`. May contain duplicates."""

        def read_affected_ids(table: Table) -> DataFrame:
            parts = [
                part for part in self._snapshot.parts(table) if part.last > commit_no
            ]
            rows = self._snapshot.read(table, parts)
            return rows.where(F.col("commit_no") > commit_no).select("purchase_id")

        return union_all(map(read_affected_ids, (EVIDENCE_TABLE, STORED_TABLE)))


class Extracts:
    """The extracts stored under `path`. They belong to one set of input tables and can always be rebuilt."""

    def __init__(self, spark: SparkSession, path: str):
        # Rules that use a different set of events or requests get separate extracts.
        self._log = CommitLog(
            spark, f"{path}/rules-{compute_fingerprint(list(Event), list(Request))}"
        )
        self._writing = Lock()

    @classmethod
    def of(cls, store: HistoryStore) -> "Extracts":
        """Return the extracts located in the directory of `store`."""
        return cls(store.spark, f"{store.path}/extracts")

    def catch_up(self, tables: Tables, settings: Settings) -> ExtractedTables:
        """Sync the extracts with the files of `tables` in a single commit and return the updated tables."""
        copies = [
            copy
            for copy in COPIES
            if copy.source != "card_state" or tables.card_state is not None
        ]
        with self._writing, scratch_scope(tables.spark):
            with self._log.commit() as commit:
                changes = sync_copies(commit, tables, copies)
                extracted = ExtractedTables(commit, tables)
                history_changes = changes.pop("forecast_history", None)
                run_concurrently(
                    tables.spark,
                    lambda: _update_evidence(commit, extracted, settings, changes),
                    lambda: history_changes
                    and _update_stored(commit, extracted, history_changes),
                )
            return ExtractedTables(self._log.latest(), tables)

    def stored(
        self, tables: Tables, purchase_ids: KeySet | None = None
    ) -> DataFrame | None:
        """Return `ExtractedTables.stored` without syncing, for read-only callers, or None if it is stale."""
        snapshot = self._log.latest()
        is_fresh = is_up_to_date(snapshot, tables, "forecast_history")
        return (
            _read_derived_table(snapshot, STORED_TABLE, purchase_ids)
            if is_fresh
            else None
        )

    def superseded(self, retention: timedelta | None = None) -> list[str]:
        """List the directories that can be deleted; see `CommitLog.superseded`."""
        return self._log.superseded(retention)


def compute_fingerprint(*values: object) -> str:
    """Return a short hash of `values` that is stable across processes."""
    return sha256(repr(values).encode()).hexdigest()[:16]


def _read_derived_table(
    snapshot: Snapshot, table: Table, purchase_ids: KeySet | None
) -> DataFrame:
    rows = snapshot.read(table, keys=purchase_ids)
    latest = _get_latest_commit_rows(rows) if len(snapshot.parts(table)) > 1 else rows
    return latest.where("is_row").drop("is_row", "commit_no")


def _update_evidence(
    commit: PendingCommit,
    tables: ExtractedTables,
    settings: Settings,
    changes: dict[str, Difference],
) -> None:
    """Update the evidence incrementally where possible.

    Code lists and configured rights affect every purchase, so changing them forces a full rebuild and a new `edition`.
    """
    notes = commit.manifest.notes
    fingerprint = compute_fingerprint(
        tables.codes, settings.rights, tables.card_state is None
    )
    if notes.get("basis") != fingerprint:
        notes.update(basis=fingerprint, edition=uuid4().hex)
        commit.drop(EVIDENCE_TABLE)
        _replace_purchase_rows(commit, EVIDENCE_TABLE, gather(tables, settings))
    elif changes:
        changed_rows = dict(
            zip(changes, run_concurrently(tables.spark, *changes.values()))
        )
        if (
            evidence := recompute_affected_evidence(
                tables, settings, changed_rows, tables.evidence
            )
        ) is not None:
            _replace_purchase_rows(
                commit, EVIDENCE_TABLE, evidence, changed_rows.get("purchase")
            )


def _update_stored(
    commit: PendingCommit, tables: Tables, load_changes: Difference
) -> None:
    if not commit.parts(STORED_TABLE):
        commit.add(
            STORED_TABLE,
            tables.forecast_history,
            condense=lambda rows: _add_commit_metadata(current_rows(rows), commit),
        )
    elif (purchase_ids := KeySet(load_changes().select("purchase_id"))).size:
        versions = tables.find("forecast_history", "purchase_id", purchase_ids)
        _replace_purchase_rows(
            commit,
            STORED_TABLE,
            current_rows(versions),
            purchase_ids.keys.toDF("purchase_id"),
        )


def _replace_purchase_rows(
    commit: PendingCommit,
    table: Table,
    rows: DataFrame,
    tombstones: DataFrame | None = None,
) -> None:
    """Replace all existing rows of the purchases in `rows`, and delete those of purchases only in `tombstones`."""
    commit.add(table, _add_commit_metadata(rows, commit, tombstones))
    commit.merge(table)


def _add_commit_metadata(
    rows: DataFrame, commit: PendingCommit, tombstones: DataFrame | None = None
) -> DataFrame:
    rows = rows.withColumn("is_row", F.lit(True))
    if tombstones is not None:
        rows = rows.unionByName(
            tombstones.select("purchase_id"), allowMissingColumns=True
        )
    return rows.withColumn("commit_no", F.lit(commit.manifest.commit_no))
