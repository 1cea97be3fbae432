"""Date expressions that track their lineage.

Rules compose forecasts from these estimates, so a single rule definition yields both the date and,
for the critical path, the card or evidence that determines it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.functions.columns import first_match, named, typed_null, let


@dataclass(frozen=True)
class Estimate:
    """A date and its lineage, which `basis` builds lazily as a struct of `card_id` and `source`."""

    day: Column
    basis: Callable[[], Column]

    def moved(self, transform: Callable[[Column], Column]) -> "Estimate":
        """Return an estimate with `transform` applied to the date and the basis unchanged."""
        return Estimate(let(self.day, transform), self.basis)


def observed_estimate(day: Column, source: str) -> Estimate:
    """Create an estimate from a date in the evidence, with no dependency on another card."""
    return Estimate(
        day, lambda: F.struct(named(card_id=typed_null("int"), source=F.lit(source)))
    )


def choose_estimate(
    *branches: tuple[Column, Estimate], otherwise: Estimate | None = None
) -> Estimate:
    """Return the estimate of the first matching (condition, estimate) branch, falling back to `otherwise` or null."""

    def build_case_when(get_field: Callable[[Estimate], Column]) -> Column:
        case_expr = first_match(
            (condition, get_field(estimate)) for condition, estimate in branches
        )
        return case_expr.otherwise(get_field(otherwise)) if otherwise else case_expr

    return Estimate(
        build_case_when(lambda estimate: estimate.day),
        lambda: build_case_when(lambda estimate: estimate.basis()),
    )


def coalesce_estimates(*estimates: Estimate) -> Estimate:
    """Return the first estimate with a non-null date."""
    return _match_estimate_by_date(
        estimates, F.coalesce(*(estimate.day for estimate in estimates))
    )


def latest_estimate(*estimates: Estimate) -> Estimate:
    """Return the estimate with the latest non-null date. Ties resolve to the first one listed."""
    return _match_estimate_by_date(
        estimates, F.greatest(*(estimate.day for estimate in estimates))
    )


def _match_estimate_by_date(estimates: tuple[Estimate, ...], day: Column) -> Estimate:
    return Estimate(
        day,
        lambda: first_match(
            (estimate.day == day, estimate.basis()) for estimate in estimates
        ),
    )
