"""Determine the actual progress of a purchase, even if its forecast stops at an earlier card."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.functions.columns import named, zero_if_null
from tenderline.plans.milestones import Milestone
from tenderline.plans.rules import RULES
from tenderline.plans.run import Run, RunContext
from tenderline.vocabulary import SIDE_CARDS, Card


@dataclass(frozen=True)
class CardProgress:
    """The result of evaluating a dated card's rule independently of all other cards.

    Attributes:
        evidence: A struct of the `card_id` and its `fact_date`, if known; null if the card does not apply.
        anchors: The cards that its forecast can be calculated from.
    """

    evidence: Column
    anchors: frozenset[int]


@lru_cache(maxsize=128)
def standing(card: Card, context: RunContext) -> CardProgress:
    """Evaluate the rule for `card` in isolation on a row of `evidence.gather`. Meetings have no `fact_date`."""
    anchors: set[int] = set()
    definition = RULES[card].state(Run(context, context.calendar, F.array(), anchors))
    fact_date = definition.fact if isinstance(definition, Milestone) else F.lit(None)
    evidence = F.struct(named(card_id=F.lit(card), fact_date=fact_date.cast("date")))
    applies = F.lit(True) if definition.applies is None else definition.applies
    return CardProgress(F.when(applies, evidence), frozenset(anchors))


def is_on_main_path(card: Column) -> Column:
    """Return whether `card`, a struct with a `card_id`, counts toward the progress of its purchase."""
    return ~card.card_id.isin(*SIDE_CARDS)


def count_cards_passed(
    cards: Column | str, is_done: Callable[[Column], Column]
) -> Column:
    """Count the `cards` up to and including the last main-path card that satisfies `is_done`.

    Incomplete cards in that range are considered skipped.
    """

    def get_position_if_done(card: Column, index: Column) -> Column:
        return F.when(is_done(card) & is_on_main_path(card), index + 1)

    return zero_if_null(F.array_max(F.transform(cards, get_position_if_done)))
