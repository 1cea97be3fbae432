"""Build the evidence: one denormalized row per purchase with the inputs the rules need.

Each source is aggregated to one row per purchase before it is joined. These aggregates are all
partitioned by purchase id, so joining them needs no further shuffle and no join fans out.
The evidence does not depend on the history, the calendar or the run date.
"""

from collections.abc import Collection
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import any_of, is_in, named
from tenderline.operators import headers, requests
from tenderline.operators.amounts import aggregate_amounts
from tenderline.operators.changes import DEPENDENCY_DEPTH
from tenderline.operators.checkpoints import aggregate_execution_dates
from tenderline.operators.events import Event, event_digest
from tenderline.operators.hierarchy import Hierarchy, build_typed_edges
from tenderline.operators.lots import join_lot_summaries
from tenderline.operators.relational import join_summaries
from tenderline.settings import Settings
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables
from tenderline.vocabulary import Card, StateName


class Source(Enum):
    """Sources that can be joined to a purchase, other than logged events and requests."""

    CODE = auto()
    STATE = auto()
    SCHEDULE = auto()
    AMOUNTS = auto()
    LOTS = auto()
    CHECKPOINTS = auto()
    SITTINGS = auto()


class Request(Enum):
    """Request kinds for which a rule can look up a purchase's latest request."""

    SPECIFICATION = auto()
    PRICE = auto()
    AGREED_PRICE = auto()
    DOCUMENTS = auto()
    EARLY_CHANGE = auto()
    LATE_CHANGE = auto()
    ANY_CONTRACT = auto()
    TENDER_CONTRACT = auto()
    DIRECT_CONTRACT = auto()

    def newest(self) -> Column:
        """Return the purchase's latest request of this kind as a struct, or null if it has none."""
        return F.get("requests", list(Request).index(self))


Dependency = Source | Event | Request

ELIGIBILITY_DEPENDENCIES = frozenset(
    {Source.CODE, Source.STATE, Source.SCHEDULE, Source.AMOUNTS}
)
ALL_DEPENDENCIES = frozenset({*Source, *Event, *Request})

# The evidence derived from each source table, largest table first.
DEPENDENCIES_BY_TABLE: dict[str, frozenset[Dependency]] = {
    "activity_log": frozenset({*Event, *Request}),
    "activity_record": frozenset({Source.STATE, *Request}),
    "request_reviewer": frozenset(Request),
    "activity_relation": frozenset({Source.SCHEDULE, Source.CHECKPOINTS, *Request}),
    "activity": frozenset({Source.CODE, Source.SCHEDULE, Source.CHECKPOINTS, *Request}),
    "financial_value": frozenset({Source.AMOUNTS}),
    "lot_export": frozenset({Source.LOTS}),
    "user_account": frozenset(Event),
    "card_state": frozenset({Source.SITTINGS}),
}


class TablesWithEvidence(Tables):
    """Tables with cached purchase `evidence`, as computed by `gather` for the given `rights`.

    The cache is invalidated when the tables are reopened or any table other than the history is replaced.
    """

    def __init__(self, tables: Tables, rights: tuple, evidence: DataFrame):
        vars(self).update(vars(tables))
        self.rights = rights
        self.evidence = evidence

    def replace(self, **overrides: DataFrame) -> Tables:
        updated_tables = super().replace(**overrides)
        is_cache_valid = overrides.keys() <= {"forecast_history"}
        return (
            TablesWithEvidence(updated_tables, self.rights, self.evidence)
            if is_cache_valid
            else updated_tables
        )


def materialize_evidence(tables: Tables, settings: Settings) -> TablesWithEvidence:
    """Return `tables` with materialized evidence, for jobs that refresh several times on the same input."""
    return TablesWithEvidence(
        tables, settings.rights, materialize(gather(tables, settings), "evidence")
    )


def get_source_table_names(
    tables: Tables, dependencies: Collection[Dependency]
) -> list[str]:
    """Return the names of the tables, other than `purchase`, that `gather` may read for `dependencies`."""
    table_names = [
        name
        for name, provided in DEPENDENCIES_BY_TABLE.items()
        if not provided.isdisjoint(dependencies)
    ]
    return [
        name
        for name in table_names
        if name != "card_state" or tables.card_state is not None
    ]


def get_dependency_depth(dependencies: Collection[Dependency]) -> int:
    """Return the maximum depth, in edges below a purchase, of the source rows for `dependencies`."""
    if Source.CHECKPOINTS in dependencies:
        return DEPENDENCY_DEPTH
    return (
        1 if any(isinstance(dependency, Request) for dependency in dependencies) else 0
    )


def gather(
    tables: Tables,
    settings: Settings,
    dependencies: Collection[Dependency] = ALL_DEPENDENCIES,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Join every purchase to the evidence listed in `dependencies`, opening only the required tables.

    Checkpoints are several hops from a purchase. If they are required, the typed edges are materialized once
    and reused for schedules and requests. Pass `edges` to share a `build_typed_edges` result across runs.
    """
    if (
        isinstance(tables, TablesWithEvidence)
        and tables.rights == settings.rights
        and dependencies == ALL_DEPENDENCIES
    ):
        return tables.evidence
    purchase_events = {
        dependency for dependency in dependencies if isinstance(dependency, Event)
    }
    request_kinds = {
        dependency for dependency in dependencies if isinstance(dependency, Request)
    }
    # Specification requests are used only for their link, so they need no progress data.
    needs_progress = bool(request_kinds - {Request.SPECIFICATION})
    events = (
        purchase_events | {Event.AGREED, Event.AGREED_AS_REQUEST}
        if needs_progress
        else purchase_events
    )
    event_summary, edges = run_concurrently(
        tables.spark,
        lambda: event_digest(tables, settings, events) if events else None,
        lambda: (
            _materialize_edges(tables)
            if edges is None and Source.CHECKPOINTS in dependencies
            else edges
        ),
    )

    summaries = [] if edges is None else [aggregate_execution_dates(edges)]
    if Source.CODE in dependencies:
        summaries.append(headers.get_purchase_codes(tables))
    if Source.STATE in dependencies:
        summaries.append(headers.get_purchase_states(tables))
    if Source.SCHEDULE in dependencies:
        summaries.append(_get_schedule_end_dates(tables, edges))
    if Source.AMOUNTS in dependencies:
        summaries.append(aggregate_amounts(tables.financial_value, tables.codes))
    if Source.SITTINGS in dependencies and tables.card_state is not None:
        summaries.append(_get_confirmed_meetings(tables.card_state))
    if purchase_events:
        summaries.append(event_summary.withColumnRenamed("activity_id", "purchase_id"))
    if request_kinds:
        candidates = (
            _get_requests_with_progress(tables, event_summary)
            if needs_progress
            else requests.get_live_requests(tables)
        )
        summaries.append(
            _collect_latest_requests(tables, edges, candidates, request_kinds)
        )

    purchases = (
        join_lot_summaries(tables.purchase, tables.lot_export)
        if Source.LOTS in dependencies
        else tables.purchase
    )
    return join_summaries(purchases, "purchase_id", *summaries)


def _materialize_edges(tables: Tables) -> DataFrame:
    return materialize(
        build_typed_edges(tables.activity_relation, tables.activity), "edges"
    )


def _get_schedule_end_dates(tables: Tables, edges: DataFrame | None) -> DataFrame:
    if edges is None:
        return headers.summarize_schedules(tables).select("purchase_id", "schedule_end")
    schedules_by_purchase = edges.where("parent_kind = 'schedule'").groupBy(
        F.col("child_id").alias("purchase_id")
    )
    return schedules_by_purchase.agg(F.max("schedule_end").alias("schedule_end"))


def _get_confirmed_meetings(card_state: DataFrame) -> DataFrame:
    return (
        card_state.where(is_in("card_id", v.SITTING_CARDS))
        .where(F.col("state_id") == v.CONFIRMED_CARD_STATE)
        .groupBy("purchase_id")
        .agg(F.collect_set("card_id").alias("confirmed_sittings"))
    )


def _get_requests_with_progress(tables: Tables, event_summary: DataFrame) -> DataFrame:
    """Return the live requests with their review summaries and logged agreement dates.

    `proven_date` considers only `AGREED_AS_REQUEST` events.
    """
    agreements = event_summary.select(
        F.col("activity_id").alias("request_id"),
        *named(
            agreed_date=Event.AGREED.last_day(),
            proven_date=Event.AGREED_AS_REQUEST.last_day(),
        ),
    )
    reviews = requests.summarize_reviews(tables.request_reviewer)
    return join_summaries(
        requests.get_live_requests(tables), "request_id", agreements, reviews
    )


def _collect_latest_requests(
    tables: Tables,
    edges: DataFrame | None,
    candidates: DataFrame,
    request_kinds: Collection[Request],
) -> DataFrame:
    """Build each purchase's `requests` array for `Request.newest`, and `has_other_open_request` for change cards."""
    codes = tables.codes
    card_filters = requests.build_card_thread_filters(codes)
    is_agreement_confirmed = codes.is_state(StateName.AGREED) & F.isnotnull(
        "proven_date"
    )
    kind_filters = {
        Request.SPECIFICATION: card_filters[Card.SPECIFICATION],
        Request.PRICE: card_filters[Card.PRICE_APPROVAL],
        Request.AGREED_PRICE: card_filters[Card.PRICE_APPROVAL]
        & is_agreement_confirmed,
        Request.DOCUMENTS: card_filters[Card.DOCUMENTS],
        Request.EARLY_CHANGE: card_filters[Card.EARLY_CHANGE],
        Request.LATE_CHANGE: card_filters[Card.LATE_CHANGE],
        Request.ANY_CONTRACT: card_filters[Card.DRAFT_CONTRACT],
        Request.TENDER_CONTRACT: codes.is_thread(*v.TENDER_CONTRACT_THREADS),
        Request.DIRECT_CONTRACT: codes.is_thread(*v.DIRECT_CONTRACT_THREADS),
    }
    is_open_on_other_thread = (
        requests.is_open(codes)
        & codes.threads.not_named(*v.EARLY_CHANGE_THREADS).contains()
    )
    if Request.EARLY_CHANGE not in request_kinds:
        candidates = candidates.where(
            any_of(kind_filters[kind] for kind in Request if kind in request_kinds)
        )

    request_struct = F.struct(*candidates.drop("request_id", "thread_code").columns)
    latest_requests = [
        (
            F.max_by(request_struct, F.when(kind_filters[kind], F.col("request_id")))
            if kind in request_kinds
            else F.lit(None)
        )
        for kind in Request
    ]
    hierarchy = (
        tables.hierarchy
        if edges is None
        else Hierarchy(edges.where("child_kind = 'request'"))
    )
    return (
        hierarchy.to_parents(candidates, "request_id", "purchase_id")
        .groupBy("purchase_id")
        .agg(
            *named(
                requests=F.array(latest_requests),
                has_other_open_request=F.bool_or(is_open_on_other_thread),
            )
        )
    )
