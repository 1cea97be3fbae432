"""The three card types that a rule can define, and the timeline entries that each produces."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.functions.columns import first_match, let
from tenderline.functions.dates import has_elapsed, plan_distance, plan_indication
from tenderline.plans.estimates import Estimate, choose_estimate, observed_estimate
from tenderline.plans.run import Run
from tenderline.vocabulary import FACT, FORECAST, PLAN, Card, Error


@dataclass(frozen=True)
class Plan:
    """The baseline date of a milestone. A `revision` overrides it for forecasts."""

    day: Column
    revision: Column | None = None
    link: Column | None = None

    def target(self, date_type: int) -> Column:
        """Return the baseline that an actual or forecast date is compared with."""
        return (
            self.day
            if date_type == FACT or self.revision is None
            else F.coalesce(self.revision, self.day)
        )


@dataclass(frozen=True)
class Milestone:
    """A dated card that resolves to an actual date if there is evidence of one, else a forecast, else an error.

    Attributes:
        fact: The actual date, if known.
        forecast: The due date, estimated from earlier cards or from work in progress.
        applies: Whether the milestone applies to the purchase. Defaults to all purchases.
        is_done: Whether the purchase reports it as complete, which makes a missing actual date an error.
        moves_overdue: Whether a forecast due today or earlier rolls forward to the next workday.
        plan: The baseline, written before the actual or forecast entry, which records its deviation from it.
        no_forecast_error: The error reported when no forecast date can be computed.
    """

    fact: Column
    forecast: Estimate
    applies: Column | None = None
    is_done: Column | None = None
    moves_overdue: Column | bool = True
    fact_link: Column | None = None
    forecast_link: Column | None = None
    indication: Column | None = None
    plan: Plan | None = None
    no_forecast_error: Column | Error = Error.MISSING_ANCHOR

    def entries(self, card: Card, run: Run) -> list[Column]:
        """Return any plan entries, followed by the actual, forecast or error entry."""
        branches = []
        if self.plan:
            branches.append(
                (self.plan.day.isNull(), run.entry(card, error=Error.MISSING_PLAN))
            )
        fact = run.entry(card, card_url=self.fact_link, **self._dated(FACT, self.fact))
        branches.append((self.fact.isNotNull(), fact))
        if self.is_done is not None:
            branches.append(
                (self.is_done, run.entry(card, error=Error.MISSING_FACT_EVENT))
            )
        forecast = let(
            self.forecast.day,
            lambda due_date: self._forecast_entry(card, run, due_date),
        )
        return [
            *self._plan_entries(card, run),
            first_match(branches).otherwise(forecast),
        ]

    def _plan_entries(self, card: Card, run: Run) -> list[Column]:
        if self.plan is None:
            return []

        def build_plan_entry(day: Column) -> Column:
            entry = run.entry(
                card, date_type=PLAN, estimated_date=day, card_url=self.plan.link
            )
            return F.when(day.isNotNull(), entry)

        if self.plan.revision is None:
            return [build_plan_entry(self.plan.day)]
        is_pending = self.plan.day.isNotNull() & self.fact.isNull()
        return [
            build_plan_entry(self.plan.day),
            F.when(is_pending, build_plan_entry(self.plan.revision)),
        ]

    def _forecast_entry(self, card: Card, run: Run, due_date: Column) -> Column:
        day = F.when(
            F.lit(self.moves_overdue), run.calendar.bump(due_date, run.today)
        ).otherwise(due_date)
        values = self._dated(FORECAST, day)
        if run.traced:
            values["anchor"] = self.forecast.basis()
            values["basis"] = choose_estimate(
                (day != due_date, observed_estimate(day, "overdue")),
                otherwise=self.forecast,
            ).basis()
        forecast = run.entry(card, card_url=self.forecast_link, **values)
        return F.when(day.isNotNull(), forecast).otherwise(
            run.entry(card, error=self.no_forecast_error)
        )

    def _dated(self, date_type: int, day: Column) -> dict[str, Column | int | None]:
        values = {
            "date_type": date_type,
            "estimated_date": day,
            "indication": self.indication,
        }
        if self.plan:
            target = self.plan.target(date_type)
            values["indication"] = plan_indication(day, target)
            values["deviation_days"] = plan_distance(day, target)
        return values


@dataclass(frozen=True)
class Meeting:
    """A scheduled meeting. It produces no evidence, so its date is treated as actual once it has passed."""

    scheduled: Estimate
    applies: Column | None = None

    def entries(self, card: Card, run: Run) -> list[Column]:
        """Return the actual, forecast or error entry. The forecast is never rolled forward."""
        basis = self.scheduled.basis() if run.traced else None

        def build_entry(day: Column) -> Column:
            date_type = F.when(
                has_elapsed(day, run.today, run.is_confirmed(card)), FACT
            ).otherwise(FORECAST)
            entry = run.entry(
                card, date_type=date_type, estimated_date=day, anchor=basis, basis=basis
            )
            return F.when(day.isNotNull(), entry).otherwise(
                run.entry(card, error=Error.MISSING_ANCHOR)
            )

        return [let(self.scheduled.day, build_entry)]


@dataclass(frozen=True)
class Marker:
    """An undated informational card, written when both `applies` and `is_due` are true for a purchase."""

    applies: Column | None = None
    is_due: Column | bool = True

    def entries(self, card: Card, run: Run) -> list[Column]:
        """Return the marker entry if it is due and the history has no row for the card."""
        return [F.when(~run.has_any([card]) & self.is_due, run.entry(card))]
