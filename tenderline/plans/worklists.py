"""Operational worklists derived from a forecast run. Nothing here writes to the history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.operators.amounts import MONEY_TYPE, sum_money
from tenderline.operators.headers import eligibility_status
from tenderline.plans.evidence import ELIGIBILITY_DEPENDENCIES, gather
from tenderline.plans.progress import count_cards_passed, is_on_main_path, standing
from tenderline.plans.rules import RULES
from tenderline.plans.run import RunContext
from tenderline.plans.timeline import index_by_card, case_files, entries, add_outcomes
from tenderline.settings import Settings
from tenderline.sources.tables import Tables
from tenderline.vocabulary import (
    APPROVAL_CARDS,
    COMMITTEE_CARDS,
    FACT,
    FORECAST,
    Card,
    Status,
)


def summarize_blockers(tables: Tables, settings: Settings) -> DataFrame:
    """Aggregate failed purchases by budget holder, card and error, with a count, total amount and example ID.

    `blocker_rank` is 1 for the group with the most failed purchases. Ties are broken by total amount.
    """
    rank_window = Window.orderBy(F.desc("purchases"), F.desc("total_amount"))
    return (
        _results(tables, settings)
        .where(F.col("status") == Status.FAILED)
        .groupBy("owner_code", "card_id", "error")
        .agg(
            F.count("*").alias("purchases"),
            sum_money("amount").alias("total_amount"),
            F.min("purchase_id").alias("first_purchase_id"),
        )
        .withColumn("blocker_rank", F.rank().over(rank_window))
    )


def find_next_milestones(tables: Tables, settings: Settings) -> DataFrame:
    """Return the furthest milestone reached and the next milestone for each unfinished purchase.

    Forecasts that precede the furthest fact are treated as skipped, while facts dated after today
    count as remaining steps. Change requests are not on the main path and are excluded.

    Purchases that have failed or have no price yet also count as unfinished. Their `steps_ahead` end
    at `blocking_card_id`, and `due_on` is null if that card is next.
    """

    def is_step(entry: Column) -> Column:
        return entry.error.isNotNull() | entry.date_type.isin(
            FORECAST, FACT
        ) & is_on_main_path(entry)

    def is_completed(step: Column) -> Column:
        return (step.date_type == FACT) & (step.estimated_date <= settings.today)

    status = F.col("status")
    num_passed = F.col("passed")
    reached_step = F.get("steps", num_passed - 1)
    next_step = F.get("steps", num_passed)
    steps_ahead = F.size("steps") - num_passed
    return (
        _results(tables, settings)
        .withColumn("steps", F.filter("entries", is_step))
        .withColumn("passed", count_cards_passed("steps", is_completed))
        .where(
            (steps_ahead > 0)
            | ~status.isin(Status.OK, Status.EXCLUDED, Status.CANCELLED)
        )
        .select(
            "purchase_id",
            "owner_code",
            status,
            reached_step.card_id.alias("reached_card_id"),
            reached_step.estimated_date.alias("reached_on"),
            next_step.card_id.alias("next_card_id"),
            next_step.estimated_date.alias("due_on"),
            F.nullifzero(steps_ahead).alias("steps_ahead"),
            F.col("card_id").alias("blocking_card_id"),
            "error",
        )
    )


def find_stale_dates(tables: Tables, settings: Settings) -> DataFrame:
    """Return the stored dates that the current run does not confirm, with one row per dependent card.

    The history is append-only, so a card keeps anchoring forecasts after it 'no_longer_applies', and a
    fact takes precedence over new forecasts even after it has 'lost_its_evidence'. Failed purchases are
    checked only up to their error.
    """

    def has_stale_anchor(entry: Column) -> Column:
        is_stored = entry.anchor.source.isin("stored_fact", "stored_forecast")
        return is_stored & ~entry.anchor.card_id.isin(*COMMITTEE_CARDS)

    card_id = F.col("steered.anchor.card_id")
    stored = F.col("stored")[card_id]
    current = F.try_element_at(index_by_card(F.col("timeline")), card_id)
    return (
        _results(tables, settings, traced=True)
        .withColumn("steered", F.explode(F.filter("timeline", has_stale_anchor)))
        .select(
            "purchase_id",
            card_id.alias("card_id"),
            F.when(stored.fact.isNotNull(), FACT)
            .otherwise(FORECAST)
            .alias("date_type"),
            F.coalesce(stored.fact, stored.forecast).alias("stored_date"),
            current.estimated_date.alias("forecast_date"),
            F.when(current.isNull(), "no_longer_applies")
            .otherwise("lost_its_evidence")
            .alias("reason"),
            F.col("steered.card_id").alias("steered_card_id"),
            F.col("steered.estimated_date").alias("steered_date"),
        )
    )


def find_bypassed_approvals(tables: Tables, settings: Settings) -> DataFrame:
    """Return the approvals of eligible purchases that were 'missing' or 'late' at the commitment date.

    The draft contract approval is due by the signing date. All others are due by the earlier of the notice
    and signing dates. Only evidence is used; forecasts, forecast errors and the history are ignored.
    """
    context = RunContext.of(tables, settings)
    dependencies = ELIGIBILITY_DEPENDENCIES.union(
        *(RULES[card].needs for card in APPROVAL_CARDS)
    )
    approvals = F.array_compact(
        F.array([standing(card, context).evidence for card in APPROVAL_CARDS])
    )
    first_commitment = F.least("publishing_date", "finish_date")
    approved_date = F.col("fact_date")
    is_contract = F.col("card_id") == Card.DRAFT_CONTRACT
    committed_date = F.when(is_contract, F.col("finish_date")).otherwise(
        first_commitment
    )
    return (
        gather(tables, settings, dependencies)
        .where(
            (first_commitment <= settings.today)
            & (eligibility_status(tables.codes, settings) == Status.ELIGIBLE)
        )
        .select(
            "purchase_id",
            "publishing_date",
            "finish_date",
            "amount",
            F.inline(approvals),
        )
        .where(
            (committed_date <= settings.today)
            & (approved_date.isNull() | (approved_date > committed_date))
        )
        .select(
            "purchase_id",
            "card_id",
            F.when(approved_date.isNull(), "missing")
            .otherwise("late")
            .alias("finding"),
            committed_date.alias("committed_date"),
            approved_date.alias("approved_date"),
            F.datediff(approved_date, committed_date).alias("days_late"),
            F.col("amount").cast(MONEY_TYPE),
        )
    )


def _results(tables: Tables, settings: Settings, traced: bool = False) -> DataFrame:
    return add_outcomes(case_files(tables, settings), entries(tables, settings, traced))
