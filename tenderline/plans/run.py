"""Evaluate the rules in order, so that each card can depend on earlier cards.

A run is a single `aggregate` expression: each card appends its entries to an array, and later cards
look them up by index. The query plan therefore grows by one term per card, regardless of dependency
depth. With one projection per card, Spark would re-plan all the nested projections after every
stage, and fuse them into a generated method too large for the JVM to optimise.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.functions.calendar import WorkCalendar
from tenderline.functions.codes import CodeBook
from tenderline.functions.columns import any_of, constant_array, named, nth, typed_null
from tenderline.functions.text import link
from tenderline.plans.estimates import Estimate, choose_estimate, observed_estimate
from tenderline.plans.stored import has_stored_card, get_stored_card
from tenderline.settings import Settings
from tenderline.sources.schemas import to_ddl
from tenderline.sources.tables import Tables
from tenderline.vocabulary import FACT, Card

ENTRY_FIELDS = {
    "card_id": "int",
    "date_type": "int",
    "estimated_date": "date",
    "card_url": "string",
    "indication": "int",
    "deviation_days": "int",
    "error": "string",
}
# `anchor` is a date's starting point and `basis` determined its final value. They differ for overdue forecasts.
TRACE_FIELDS = dict.fromkeys(["anchor", "basis"], "struct<card_id:int,source:string>")

# Sources of an upstream card's date, highest priority first.
PRECEDENCE = ("fact", "stored_fact", "forecast", "stored_forecast")


@dataclass(frozen=True)
class RunContext:
    """The configuration and reference data that the rules need in addition to their input rows."""

    link_prefix: str
    codes: CodeBook
    calendar: WorkCalendar
    has_card_state: bool
    traced: bool

    @classmethod
    def of(
        cls, tables: Tables, settings: Settings, traced: bool = False
    ) -> "RunContext":
        """Create the context for a run over `tables`. A `traced` run records the basis of each forecast."""
        return cls(
            settings.link_prefix,
            tables.codes,
            tables.calendar,
            tables.card_state is not None,
            traced,
        )

    @property
    def entry_fields(self) -> dict[str, str]:
        """The entry schema, as a mapping of field name to data type."""
        return ENTRY_FIELDS | TRACE_FIELDS if self.traced else ENTRY_FIELDS


class CardSpec(Protocol):
    """The card definition returned by a rule. If `applies` is None, the card applies to every purchase."""

    applies: Column | None

    def entries(self, card: Card, run: "Run") -> list[Column]:
        """Return the card's entries, with null for omitted ones. Only the last entry can be an error."""


RuleFunction = Callable[["Run"], CardSpec]


class Run:
    """The state available to a rule in addition to the evidence: `today`, upstream cards and stored cards."""

    def __init__(
        self,
        context: RunContext,
        calendar: WorkCalendar,
        prior_entries: Column,
        stored_cards: set[int],
    ):
        self.codes = context.codes
        self.calendar = calendar
        self.traced = context.traced
        self.today = F.col("today")
        self._context = context
        self._earlier = prior_entries
        self._stored_cards = stored_cards
        self._blank = {
            name: typed_null(data_type).alias(name)
            for name, data_type in context.entry_fields.items()
        }
        self._last_place: dict[int, int] = {}

    def add(self, card: Card, spec: CardSpec) -> Column:
        """Reserve the next indices in the run's array for `card`, and return its array of entries."""
        entries = spec.entries(card, self)
        self._last_place[card] = max(self._last_place.values(), default=-1) + len(
            entries
        )
        if spec.applies is not None:
            entries = [F.when(spec.applies, entry) for entry in entries]
        return F.array(entries)

    def entry(self, card: Card, **values: Column | int | str | None) -> Column:
        """Build an entry struct for `card` from `values`, with the remaining fields set to null."""
        fields = {"card_id": card} | {
            name: value for name, value in values.items() if value is not None
        }
        return F.struct(
            *(
                self._blank | {name: F.lit(fields[name]).alias(name) for name in fields}
            ).values()
        )

    def estimate(self, card: Card) -> Estimate:
        """Return the date of `card` used downstream. Actual dates, new or stored, take precedence over forecasts."""
        self._stored_cards.add(card)
        dates = get_known_dates(
            card,
            self._earlier[self._last_place[card]] if card in self._last_place else None,
        )

        def build_basis() -> Column:
            source = F.coalesce(
                *(F.when(day.isNotNull(), name) for name, day in dates.items())
            )
            return F.struct(named(card_id=F.lit(card), source=source))

        return Estimate(F.coalesce(*dates.values()), build_basis)

    def has_any(self, cards: Collection[int]) -> Column:
        """Check whether the history, or this run so far, has a row for any of `cards`."""
        self._stored_cards.update(cards)
        run_entries = (
            self._earlier[index]
            for card, index in self._last_place.items()
            if card in cards
        )
        return any_of(
            [*(entry.isNotNull() for entry in run_entries), has_stored_card(cards)]
        )

    def after(self, workdays: Column | int, anchor: Estimate | Card) -> Estimate:
        """Return the estimate `workdays` (at least one) working days after `anchor`."""
        anchor = self.estimate(anchor) if isinstance(anchor, Card) else anchor
        return Estimate(self.calendar.after(workdays, anchor.day), anchor.basis)

    def from_today(self, workdays: Column | int) -> Estimate:
        """Return the estimate `workdays` (at least one) working days from today, for ongoing work with no deadline."""
        return self.after(workdays, observed_estimate(self.today, "work_in_progress"))

    def not_before_today(self, anchor: Estimate) -> Estimate:
        """Return `anchor`, clamped to no earlier than today."""
        return choose_estimate(
            (anchor.day <= self.today, observed_estimate(self.today, "overdue")),
            otherwise=anchor,
        )

    def is_in(self, request: Column, *states: str) -> Column:
        """Check whether `request` is in one of `states`."""
        return self.codes.states.named(*states).contains(request.state_code)

    def is_confirmed(self, meeting: Card) -> Column:
        """Check whether `meeting` is confirmed as held. Always false if there is no card state table."""
        if not self._context.has_card_state:
            return F.lit(False)
        return F.array_contains("confirmed_sittings", meeting)

    def link(self, code: Column | str, view: str = "") -> Column:
        """Build the URL of the form identified by `code`."""
        return link(code, self._context.link_prefix, view)


@dataclass(frozen=True)
class RuleChain:
    """A sequence of rules composed into column expressions.

    Attributes:
        entries: The array of entries produced for a purchase. It ends at the first entry with an `error`.
        applies: Whether any of the cards applies to a purchase.
        stored_cards: The cards that `entries` reads from the history.
    """

    entries: Column
    applies: Column
    stored_cards: frozenset[int]


def get_known_dates(card: Column | Card, entry: Column | None) -> dict[str, Column]:
    """Return the dates for `card` from the history and the optional run `entry`, in `PRECEDENCE` order."""
    stored = get_stored_card(card)
    dates = {"stored_fact": stored.fact, "stored_forecast": stored.forecast}
    if entry is not None:
        entry_date = entry.estimated_date
        dates |= {
            "fact": F.when(entry.date_type == FACT, entry_date),
            "forecast": entry_date,
        }
    return {name: dates[name] for name in PRECEDENCE if name in dates}


def chain_rules(rules: Mapping[Card, RuleFunction], context: RunContext) -> RuleChain:
    """Compose `rules` into a `RuleChain` that evaluates them in the given order."""
    specs: dict[Card, CardSpec] = {}
    stored_cards: set[int] = set()

    def fold_rules(calendar: WorkCalendar) -> Column:
        def append_card_entries(acc: Column, rule_index: Column) -> Column:
            run = Run(context, calendar, acc, stored_cards)
            card_entries = []
            for card, rule in rules.items():
                specs[card] = rule(run)
                card_entries.append(run.add(card, specs[card]))
            has_failed = F.try_element_at(acc, F.lit(-1)).error.isNotNull()
            return F.when(has_failed, acc).otherwise(
                F.concat(acc, nth(rule_index, card_entries))
            )

        empty_entries = F.array().cast(f"array<struct<{to_ddl(context.entry_fields)}>>")
        return F.aggregate(
            constant_array(range(len(rules)), "int"), empty_entries, append_card_entries
        )

    entries = F.array_compact(context.calendar.shared_by(fold_rules))
    conditions = (
        F.lit(True) if spec.applies is None else spec.applies for spec in specs.values()
    )
    return RuleChain(entries, any_of(conditions), frozenset(stored_cards))
