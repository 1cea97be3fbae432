"""Evaluate the forecast rules for all purchases at once.

Rules are independent across purchases, so evaluating the cards needs no shuffle once the evidence is gathered.
"""

from collections.abc import Collection
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import first_match
from tenderline.operators.headers import eligibility_status
from tenderline.plans.evidence import ELIGIBILITY_DEPENDENCIES, gather
from tenderline.plans.rules import RULES
from tenderline.plans.run import RuleChain, RunContext, chain_rules
from tenderline.plans.stored import join_stored_cards
from tenderline.settings import Settings
from tenderline.sources.concurrency import run_concurrently
from tenderline.sources.tables import Tables
from tenderline.vocabulary import FACT, FORECAST, Card, Error, Status

STATUS_COLUMNS = (
    "purchase_id",
    "code",
    "status",
    "card_id",
    "error",
    "rows_made",
    "message",
)

ERROR_MESSAGES = {
    Error.NOT_FOUND: "No purchase with a code and a state was found",
    Error.MISSING_ANCHOR: "There is no date to forecast from",
    Error.MISSING_FACT_EVENT: "The step is marked as done, but the log has no dated event for it",
    Error.MISSING_PLAN: "The planned date is not filled in",
    Error.MISSING_CALENDAR_ID: "The contract does not say which calendar its duration counts in",
}


def timeline(
    tables: Tables, settings: Settings, evidence: DataFrame | None = None
) -> DataFrame:
    """Return one row per plan, forecast, fact or new marker, numbered by `seq` within each purchase."""
    entries_df = _explode_entries(*_build_cases_and_entries(tables, settings, evidence))
    return entries_df.where("error IS NULL").drop("error")


def statuses(tables: Tables, settings: Settings) -> DataFrame:
    """Return the run status of each purchase: 'ok', 'failed', or the reason it is ineligible."""
    return add_outcomes(*_build_cases_and_entries(tables, settings)).select(
        *STATUS_COLUMNS
    )


def evaluate_eligibility(tables: Tables, settings: Settings) -> DataFrame:
    """Return the eligibility `status` of each purchase, with `start_date` set only for 'eligible' ones."""
    start_date = F.when(F.col("status") == Status.ELIGIBLE, F.col("start_date"))
    return (
        gather(tables, settings, ELIGIBILITY_DEPENDENCIES)
        .withColumn("status", eligibility_status(tables.codes, settings))
        .select("purchase_id", "status", start_date.alias("start_date"))
    )


def build_card_rows(
    tables: Tables, settings: Settings, cards: Collection[Card]
) -> DataFrame:
    """Build the rows of the given `cards` for all applicable purchases, skipping eligibility checks.

    Other cards are read from the stored history. If a date cannot be computed, the row contains only
    its `error` and is the last row for that purchase.
    """
    rules = _get_cached_rule_chain(frozenset(cards), RunContext.of(tables, settings))
    evidence = gather(
        tables,
        settings,
        {dependency for card in cards for dependency in RULES[card].needs},
    )
    purchases = join_stored_cards(
        evidence.where(rules.applies), tables.forecast_history, rules.stored_cards
    )
    return _explode_entries(
        purchases.withColumn("today", F.lit(settings.today)), rules.entries
    )


def case_files(
    tables: Tables,
    settings: Settings,
    evidence: DataFrame | None = None,
    whole_rows: bool = False,
) -> DataFrame:
    """Return one row per purchase with the inputs to `entries`: evidence, stored cards, `gate` and `today`.

    Args:
        evidence: Precomputed output of `gather`, for when it is shared across runs or has been modified.
        whole_rows: Keep the full current history rows of the stored cards instead of only their dates.
    """
    evidence = gather(tables, settings) if evidence is None else evidence
    cards = {*Card, *tables.codes.cards.codes}
    joined = join_stored_cards(evidence, tables.forecast_history, cards, whole_rows)
    return joined.withColumns(
        {
            "today": F.lit(settings.today),
            "gate": eligibility_status(tables.codes, settings),
        }
    )


def entries(tables: Tables, settings: Settings, traced: bool = False) -> Column:
    """Build an array column of the entries that a run writes for each row of `case_files`.

    An entry with an `error` terminates the array. Earlier entries are kept, and other purchases are
    unaffected. If `traced` is set, each forecast includes the `anchor` and `basis` it was derived from.
    """
    context = RunContext.of(tables, settings, traced)
    eligibility = F.col("gate")
    return (
        F.when(
            eligibility == Status.ELIGIBLE,
            _get_cached_rule_chain(frozenset(RULES), context).entries,
        )
        .when(
            eligibility == Status.NO_PRICE,
            _get_cached_rule_chain(
                frozenset({Card.PREPARATION_MARKER}), context
            ).entries,
        )
        .otherwise(F.array())
    )


def add_outcomes(purchases: DataFrame, entries_col: Column) -> DataFrame:
    """Evaluate `entries` on `case_files` rows, adding `STATUS_COLUMNS` and the error-free entries as `timeline`.

    The entries are wrapped in a generator because Spark pushes neither filters nor projections below it.
    This ensures the rules are evaluated once per purchase, regardless of downstream operations.
    """
    eligibility = F.col("gate")
    last_entry = F.try_element_at("entries", F.lit(-1))
    has_failed = last_entry.error.isNotNull()
    card_id = F.when(has_failed, last_entry.card_id)
    error = F.when(eligibility == Status.NOT_FOUND, Error.NOT_FOUND).otherwise(
        last_entry.error
    )
    status = (
        F.when(eligibility != Status.ELIGIBLE, eligibility)
        .when(has_failed, Status.FAILED)
        .otherwise(Status.OK)
    )
    row_count = F.size("entries") - has_failed.cast("int")
    return purchases.withColumn("entries", F.explode(F.array(entries_col))).withColumns(
        {
            "status": status,
            "card_id": card_id,
            "error": error,
            "rows_made": row_count.cast("bigint"),
            "message": _format_error_message(error, card_id),
            "timeline": F.slice("entries", 1, row_count),
        }
    )


def index_by_card(entries_col: Column) -> Column:
    """Convert the facts and forecasts in an array of entries to a map keyed by card ID."""
    dated_entries = F.filter(
        entries_col, lambda entry: entry.date_type.isin(FORECAST, FACT)
    )
    return F.map_from_entries(
        F.transform(dated_entries, lambda entry: F.struct(entry.card_id, entry))
    )


def _build_cases_and_entries(
    tables: Tables, settings: Settings, evidence: DataFrame | None = None
) -> list:
    """Run `case_files` and `entries` concurrently, so building the rules overlaps the first evidence jobs."""
    tasks = partial(case_files, tables, settings, evidence), partial(
        entries, tables, settings
    )
    return run_concurrently(tables.spark, *tasks)


@lru_cache(maxsize=16)
def _get_cached_rule_chain(cards: frozenset[Card], context: RunContext) -> RuleChain:
    """Build and cache the rule chain. Building all rules takes seconds, too slow to repeat per micro-batch."""
    return chain_rules(
        {card: RULES[card].state for card in Card if card in cards}, context
    )


def _format_error_message(error: Column, card_id: Column) -> Column:
    message = first_match(
        (error == error_code, F.lit(text))
        for error_code, text in ERROR_MESSAGES.items()
    )
    return F.coalesce(
        F.concat(message, F.lit(" (card "), card_id.cast("string"), F.lit(")")), message
    )


def _explode_entries(purchases: DataFrame, entries_col: Column) -> DataFrame:
    exploded = purchases.select(
        "purchase_id", F.posexplode(entries_col).alias("position", "entry")
    )
    return exploded.select(
        "purchase_id", (F.col("position") + 1).alias("seq"), "entry.*"
    )
