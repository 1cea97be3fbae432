"""Compute schedule slack: how far each open milestone can slip before the notice misses its deadline.

The rules are not invertible, because they snap to weekly and half-monthly slots and take the latest of
several cards. Instead, a binary search evaluates them forwards with one card pinned to a candidate date.
The search runs within each purchase's row, with no date enumeration or extra shuffle. Each trial starts
from the baseline run's dates and re-evaluates only the downstream cards whose dates can still change.
"""

from functools import lru_cache
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.calendar import MAX_CALENDAR_DAYS, WorkCalendar
from tenderline.functions.columns import constant_array, named, nth, typed_null, let
from tenderline.plans.estimates import Estimate, observed_estimate
from tenderline.plans.rules import RULES
from tenderline.plans.run import Run, RunContext, get_known_dates
from tenderline.plans.stored import get_stored_card
from tenderline.plans.timeline import index_by_card, case_files, entries
from tenderline.settings import Settings
from tenderline.sources.tables import Tables
from tenderline.vocabulary import (
    COMMITTEE_CARDS,
    FORECAST,
    MARKER_CARDS,
    SITTING_CARDS,
    Card,
)

NOTICE = Card.NOTICE_PUBLISHED
EARLIER_CARDS = [
    card
    for card in takewhile(lambda card: card != NOTICE, Card)
    if card not in MARKER_CARDS
]

# A trial holds one date per card. Committee cards have no rule, and come first so that every rule can read them.
CARDS_WITH_RULES = [card for card in (*EARLIER_CARDS, NOTICE) if card in RULES]
TRIAL_CARDS = [*COMMITTEE_CARDS, *CARDS_WITH_RULES]

# The notice date is monotonic in the pinned date, except within this many working days of the calendar's end.
# There the tender documents date can fall outside the calendar, and falls back to an earlier anchor card.
UNORDERED_LAST_DAYS = 32


def slack(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per open card before the notice, for each purchase with a notice forecast.

    A card is open if it has a `forecast_date` and no stored actual date. Its `latest_date` is the last working
    day after today, up to the purchase's `limit_date`, for which the run still reaches the notice and
    forecasts it by that deadline. It is null if no such day exists or the deadline is not in the calendar.
    Each card is varied independently while the others follow their rules. `slack_days` is the number of
    working days from the forecast to the latest date, and is negative if the forecast is already too late.
    """
    ordinal = tables.calendar.ordinal
    card_id = F.col("card_id")
    notice = F.col("dates")[NOTICE]
    card_entry = F.col("dates")[card_id]
    stored = get_stored_card(card_id)
    forecast = F.when(card_id.isin(*COMMITTEE_CARDS), stored.forecast)
    forecast = forecast.when(
        card_entry.date_type == FORECAST, card_entry.estimated_date
    )
    cards = constant_array(TRIAL_CARDS, "int")
    latest_date = _latest_feasible_date(RunContext.of(tables, settings))
    return (
        case_files(tables, settings)
        .where("publishing_date IS NULL AND limit_date IS NOT NULL")
        .withColumn(
            "dates", F.explode(F.array(index_by_card(entries(tables, settings))))
        )
        .where(notice.date_type == FORECAST)
        .select("*", F.inline(F.array(_build_baseline(cards))))
        .select("*", F.posexplode(cards).alias("place", "card_id"))
        .where((card_id != NOTICE) & forecast.isNotNull() & stored.fact.isNull())
        .withColumns({"forecast_date": forecast, "notice_date": notice.estimated_date})
        .withColumn("latest_date", F.explode(F.array(latest_date)))
        .select(
            "purchase_id",
            "card_id",
            "forecast_date",
            "latest_date",
            (ordinal(F.col("latest_date")) - ordinal(F.col("forecast_date"))).alias(
                "slack_days"
            ),
            "notice_date",
            "limit_date",
        )
    )


class _TrialRun(Run):
    """A run that reads card dates from the `days` array, in `TRIAL_CARDS` order, and produces no links."""

    def __init__(self, context: RunContext, calendar: WorkCalendar, days: Column):
        super().__init__(context, calendar, F.array(), set())
        self._days = days

    def estimate(self, card: Card) -> Estimate:
        return observed_estimate(self._days[TRIAL_CARDS.index(card)], "trial")

    def link(self, code: Column | str, view: str = "") -> Column:
        return typed_null("string")


def _build_baseline(cards: Column) -> Column:
    """Build a struct of the baseline dates for `cards` (`days`) and the indices that can change (`movable`).

    Card applicability and actual dates, other than meeting dates, depend only on the evidence.
    """

    def index_if_movable(card: Column, index: Column) -> Column:
        entry = F.col("dates")[card]
        return F.when(
            (entry.date_type == FORECAST) | entry.card_id.isin(*SITTING_CARDS), index
        )

    days = F.transform(cards, lambda card: _effective_date(card, F.col("dates")[card]))
    return F.struct(
        named(days=days, movable=F.array_compact(F.transform(cards, index_if_movable)))
    )


@lru_cache(maxsize=4)
def _latest_feasible_date(context: RunContext) -> Column:
    return context.calendar.shared_by(
        lambda calendar: _search_latest_date(context, calendar)
    )


def _search_latest_date(context: RunContext, calendar: WorkCalendar) -> Column:
    """Binary search the working-day ordinals for the latest feasible date.

    Invariant: `low` is feasible or is today, and no ordinal above `high` is feasible.

    The baseline run has already evaluated the forecast. If it is on time, the last candidate is probed first,
    which ends the search for cards that do not block the notice. Otherwise the earliest candidate is probed
    first, which ends the search for cards that cannot bring the notice within its deadline.
    """
    deadline = F.col("limit_date")
    forecast = F.col("forecast_date")
    today_ord = calendar.ordinal(F.col("today"))
    forecast_ord = calendar.ordinal(forecast)
    max_ord = F.when(
        calendar.is_listed(deadline), calendar.ordinal(deadline)
    ).otherwise(today_ord)
    is_on_schedule = F.col("notice_date") <= deadline

    def is_near_calendar_end(ordinal: Column) -> Column:
        return calendar.workday(ordinal + UNORDERED_LAST_DAYS).isNull()

    def narrow_bounds(days: Column, step: Column) -> Column:
        def probe(ordinal: Column) -> Column:
            is_on_time = (
                _forecast_notice_with_pinned_date(
                    calendar.workday(ordinal), context, calendar
                )
                <= deadline
            )
            return F.when(is_on_time, _search_bounds(ordinal, days.high)).otherwise(
                _search_bounds(days.low, ordinal - 1)
            )

        ordinal = (
            F.when(
                is_near_calendar_end(days.high) | (step == 0) & is_on_schedule,
                days.high,
            )
            .when(step == 0, days.low + 1)
            .otherwise(F.shiftright(days.low + days.high + 1, 1))
        )
        return F.when(days.low < days.high, let(ordinal, probe)).otherwise(days)

    was_probed = (
        (calendar.workday(forecast_ord) == forecast)
        & (today_ord < forecast_ord)
        & (forecast_ord <= max_ord)
    )
    initial_bounds = (
        F.when(was_probed & is_on_schedule, _search_bounds(forecast_ord, max_ord))
        .when(
            was_probed & ~is_near_calendar_end(max_ord),
            _search_bounds(today_ord, forecast_ord - 1),
        )
        .otherwise(_search_bounds(today_ord, max_ord))
    )
    steps = constant_array(
        range(1 + UNORDERED_LAST_DAYS + MAX_CALENDAR_DAYS.bit_length()), "int"
    )
    latest_ord = F.aggregate(
        steps,
        initial_bounds,
        narrow_bounds,
        lambda days: F.when(days.low > today_ord, days.low),
    )
    return calendar.workday(latest_ord)


def _forecast_notice_with_pinned_date(
    pinned_date: Column, context: RunContext, calendar: WorkCalendar
) -> Column:
    """Forecast the notice with the row's card set to `pinned_date`. Return null if a downstream card fails."""

    def recompute_card(days: Column, index: Column) -> Column:
        trial = _TrialRun(context, calendar, days)
        card = constant_array(TRIAL_CARDS, "int")[index]
        trial_entries = [
            RULES[rule_card].state(trial).entries(rule_card, trial)[-1]
            for rule_card in CARDS_WITH_RULES
        ]

        def apply_entry(entry: Column) -> Column:
            new_date = F.when(card == NOTICE, entry.estimated_date).otherwise(
                _effective_date(card, entry)
            )
            return F.when(entry.error.isNull(), _replace_date_at(days, index, new_date))

        needs_update = (index > F.col("place")) & days.isNotNull()
        return F.when(
            needs_update,
            let(nth(index, trial_entries, len(COMMITTEE_CARDS)), apply_entry),
        ).otherwise(days)

    initial_days = _replace_date_at(F.col("days"), F.col("place"), pinned_date)
    return F.aggregate(
        "movable",
        initial_days,
        recompute_card,
        lambda days: days[TRIAL_CARDS.index(NOTICE)],
    )


def _effective_date(card: Column, entry: Column) -> Column:
    return F.coalesce(*get_known_dates(card, entry).values())


def _replace_date_at(days: Column, index: Column, new_date: Column) -> Column:
    return F.concat(
        F.slice(days, 1, index),
        F.array(new_date),
        F.slice(days, index + 2, len(TRIAL_CARDS)),
    )


def _search_bounds(low: Column, high: Column) -> Column:
    return F.struct(named(low=low, high=high))
