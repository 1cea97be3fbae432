"""Forecast intervals calibrated on historical milestone durations.

The rules use each step's allowed lead time, but actual steps take longer. For every past day of every
purchase, this model measures the remaining wait of each milestone that was open on that day.
A milestone is forecast from observations in the same stratum: the same card, last completed card
and stalled flag. Milestones that are still open are treated as right-censored (Kaplan-Meier),
and each budget holder has its own pace factor.

Waits are measured in working days. The exception is execution, whose duration is set by the contract and
can extend beyond the work calendar, so it is measured in calendar days from its planned end.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderline.functions.calendar import WorkCalendar
from tenderline.functions.columns import all_of, any_of, holds, named, zero_if_null, let
from tenderline.operators.history import MILESTONE_KEY
from tenderline.operators.skew import salted_lookup_join
from tenderline.plans.progress import count_cards_passed, standing
from tenderline.plans.replay import get_inputs_as_of
from tenderline.plans.rules import RULES
from tenderline.plans.run import RunContext
from tenderline.plans.timeline import index_by_card, case_files, entries
from tenderline.settings import Settings
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables
from tenderline.vocabulary import FACT, FORECAST, MARKER_CARDS, SIDE_CARDS, Card, Status

DATED_CARDS = [card for card in Card if card in RULES and card not in MARKER_CARDS]
QUANTILES = {"earliest": 0.1, "likely": 0.5, "latest": 0.9}
CALIBRATION_KEY = ("card_id", "after_card_id", "is_stalled")

# The prior for each quantile, as a multiple of the rule-based wait.
RULE_MULTIPLES = {"earliest": 0.5, "likely": 1.0, "latest": 2.0}
DAYS_PER_WORKDAY = 7 / 5


@dataclass(frozen=True)
class CalibrationConfig:
    """Hyperparameters of the calibration model.

    Attributes:
        stalled_after_days: A purchase is stalled once no milestone has completed for longer than this.
        prior_weight: A stratum's interval is shrunk towards its parent group's, and a card's towards its rule's.
            The prior counts as this many observations, so it dominates only where data is sparse.
        pace_prior_weight: The number of pseudo-observations at the average pace for each budget holder.
    """

    stalled_after_days: int = 30
    prior_weight: float = 5.0
    pace_prior_weight: float = 50.0


def build_forecast_intervals(
    tables: Tables,
    settings: Settings,
    model: CalibrationConfig = CalibrationConfig(),
    evidence: DataFrame | None = None,
) -> DataFrame:
    """Return a median date and an 80% prediction interval for every forecast in the timelines.

    No date precedes the same quantile of its rule's anchor cards. `basis` gives the main source of an
    interval: 'learned' from the milestone's own stratum, 'pooled' across the strata of its card, or
    the 'rule' alone. A milestone 'bypassed' by a later one keeps the rule-based date and has no
    interval. `observations` counts the episodes that milestones have spent in its stratum.

    Args:
        evidence: The output of `gather`, to use instead of the evidence derived from `tables`.
    """
    today, calendar = settings.today, tables.calendar
    progress = build_purchase_progress(tables, settings, evidence).where(
        F.col("gate") == Status.ELIGIBLE
    )
    waits = materialize(
        count_remaining_waits(progress, calendar, today, model), "waits"
    )
    pace_factors = materialize(_compute_pace_factors(waits, model), "paces")
    wait_quantiles = _ranges(
        salted_lookup_join(waits, pace_factors, "owner_code", "left")
    )

    progress_with_pace = salted_lookup_join(
        progress, pace_factors, "owner_code", "left", row_id="purchase_id"
    )
    milestones = _build_milestone_situations(
        progress_with_pace.withColumn("day", F.lit(today)), model
    )
    estimates = _add_estimates(
        milestones.join(F.broadcast(wait_quantiles), "card_id", "left"),
        calendar,
        today,
        model,
    )
    context = RunContext.of(tables, settings)
    anchors = {
        card: standing(card, context).anchors - set(SIDE_CARDS) for card in DATED_CARDS
    }
    return (
        estimates.groupBy("purchase_id", "contract_days")
        .agg(F.sort_array(F.collect_list("estimate")).alias("estimates"))
        .select(
            "purchase_id", F.inline(_enforce_anchor_order(F.col("estimates"), anchors))
        )
        .where("rule_date IS NOT NULL")
        .select(
            *MILESTONE_KEY,
            "rule_date",
            *named(
                earliest_date=F.col("earliest"),
                likely_date=F.coalesce("likely", "rule_date"),
            ),
            *named(latest_date=F.col("latest")),
            "basis",
            "observations",
        )
    )


def backtest(
    tables: Tables,
    settings: Settings,
    cutoff: date,
    model: CalibrationConfig = CalibrationConfig(),
) -> DataFrame:
    """Forecast from the evidence as of the end of `cutoff`, and evaluate each card against later actuals.

    See `plans.replay` for what cannot be reconstructed. `forecasts` counts the scored intervals: those
    entirely in the past, where a milestone that is still open counts as a miss. The others are
    `unjudged` if they extend beyond today, and `abandoned` if their milestone will never complete, because
    it was bypassed, no longer applies, or its purchase is no longer forecast.
    """
    snapshot_tables, evidence = get_inputs_as_of(
        tables, settings, cutoff + timedelta(1)
    )
    forecasts = build_forecast_intervals(
        snapshot_tables, replace(settings, today=cutoff), model, evidence
    )
    actuals = _build_milestone_situations(
        build_purchase_progress(tables, settings).withColumn(
            "day", F.lit(settings.today)
        ),
        model,
    )
    actual_date, earliest, likely, latest = (
        F.col(f"{name}_date") for name in ("fact", *QUANTILES)
    )
    can_complete = actual_date.isNotNull() | (
        F.col("gate") == Status.ELIGIBLE
    ) & ~F.col("is_bypassed")
    is_abandoned = ~holds("can_happen")
    is_scored = ~is_abandoned & (latest <= settings.today)

    def avg_scored(value: Column) -> Column:
        return F.avg(F.when(is_scored, value.cast("double")))

    return (
        forecasts.where(latest.isNotNull())
        .join(
            actuals.select(
                *MILESTONE_KEY, actual_date, can_complete.alias("can_happen")
            ),
            list(MILESTONE_KEY),
            "left",
        )
        .groupBy("card_id")
        .agg(
            F.count_if(is_scored).alias("forecasts"),
            F.count_if(~is_abandoned & ~is_scored).alias("unjudged"),
            F.count_if(is_abandoned).alias("abandoned"),
            avg_scored(holds(actual_date < earliest)).alias("share_early"),
            avg_scored(holds(actual_date.between(earliest, latest))).alias(
                "share_in_range"
            ),
            avg_scored(holds(actual_date <= likely)).alias("share_by_likely_date"),
            avg_scored(F.abs(F.datediff(actual_date, likely))).alias("mean_abs_error"),
            avg_scored(F.datediff(latest, earliest)).alias("mean_range_days"),
        )
    )


def build_purchase_progress(
    tables: Tables, settings: Settings, evidence: DataFrame | None = None
) -> DataFrame:
    """Return one row per purchase with its applicable `cards`, each with its actual or rule-based date.

    Actual dates are kept even when a gate or an error leaves the purchase without rule-based dates.
    """

    def add_dates(card: Column) -> Column:
        entry = F.try_element_at("written", card.card_id)
        actual_date, rule_date = (
            F.when(entry.date_type == kind, entry.estimated_date)
            for kind in (FACT, FORECAST)
        )
        return card.withField(
            "fact_date", F.coalesce(card.fact_date, actual_date)
        ).withField("rule_date", rule_date)

    context = RunContext.of(tables, settings)
    applicable_cards = F.array_compact(
        F.array([standing(card, context).evidence for card in DATED_CARDS])
    )
    signing_date = F.coalesce("finish_date", F.lit(settings.today))
    duration = F.when(F.col("duration_days").between(0, 36_500), F.col("duration_days"))
    contract_end = tables.calendar.add_duration(
        signing_date, duration, F.col("calendar_code")
    )
    contract_days = F.coalesce(
        F.datediff(contract_end, signing_date),
        (duration * DAYS_PER_WORKDAY).cast("int"),
    )
    agreed_end = F.coalesce(
        "contract_end_date", F.date_add("finish_date", contract_days), "execution_date"
    )
    progress = (
        case_files(tables, settings, evidence)
        .withColumn(
            "written", F.explode(F.array(index_by_card(entries(tables, settings))))
        )
        .withColumn("cards", F.transform(applicable_cards, add_dates))
        .select(
            "purchase_id",
            "owner_code",
            "gate",
            "cards",
            zero_if_null(contract_days).alias("contract_days"),
            F.coalesce("last_plan_date", agreed_end, signing_date).alias("planned_end"),
            F.least("start_date", F.array_min("cards.fact_date")).alias("begun_on"),
        )
    )
    return materialize(progress, "progress")


def count_remaining_waits(
    progress: DataFrame, calendar: WorkCalendar, today: date, model: CalibrationConfig
) -> DataFrame:
    """Build a histogram of the `days` milestones had left on each past day, by budget holder and stratum.

    An episode is a run of days in one stratum, over which the remaining wait falls by one per day. Each
    is counted as a range of waits, regardless of length or age. `spells` counts those that end at `days`.
    """
    now = F.lit(today)
    day = F.col("day")
    actual_date = F.col("fact_date")
    event_dates = F.array_append("cards.fact_date", F.col("begun_on"))
    stall_dates = F.transform(
        event_dates,
        lambda event_date: F.date_add(event_date, model.stalled_after_days + 1),
    )
    transition_dates = F.array_distinct(
        F.concat(event_dates, stall_dates, F.array("planned_end", now))
    )
    episodes = (
        progress.withColumn("passed_today", _count_cards_passed_as_of(now))
        .withColumn(
            "turns",
            F.sort_array(
                F.filter(transition_dates, lambda x: x.between(F.col("begun_on"), now))
            ),
        )
        .select("*", F.posexplode_outer("turns").alias("turn", "day"))
        .withColumn("last_day", F.date_sub(F.get("turns", F.col("turn") + 1), 1))
        .where("last_day IS NOT NULL")
    )

    def to_ordinal(date_col: Column) -> Column:
        return F.when(_is_execution(), F.unix_date(date_col)).otherwise(
            calendar.ordinal(date_col)
        )

    # Before its planned end, execution contributes a single wait, counted only once that date is reached.
    is_awaiting_end = _is_execution() & ~F.col("is_stalled")
    planned_end = F.col("planned_end")
    wait_end = to_ordinal(F.least(actual_date, now))
    first_day = F.when(is_awaiting_end, to_ordinal(planned_end)).otherwise(
        to_ordinal(F.date_sub(day, 1)) + 1
    )
    last_day = to_ordinal(
        F.when(is_awaiting_end, planned_end).otherwise(F.col("last_day"))
    )
    was_open = (F.col("position") >= F.col("passed")) & ~holds(actual_date <= day)
    can_complete = actual_date.isNotNull() | (
        F.col("position") >= F.col("passed_today")
    )
    deltas = F.stack(
        F.lit(2), wait_end - last_day, F.lit(1), wait_end - first_day + 1, F.lit(-1)
    ).alias("edge", "step")

    group_cols = ("owner_code", *CALIBRATION_KEY, "has_ended")
    edge_window = Window.partitionBy(*group_cols).orderBy("edge")
    return (
        _build_milestone_situations(episodes, model)
        .where(
            was_open
            & can_complete
            & (first_day <= last_day)
            & ~(is_awaiting_end & (planned_end > now))
        )
        .select(*group_cols[:-1], holds(actual_date <= now).alias("has_ended"), deltas)
        .groupBy(*group_cols, "edge")
        .agg(*named(step=F.sum("step"), spells=F.count_if(F.col("step") > 0)))
        .select(
            "*",
            *named(
                count=F.sum("step").over(edge_window),
                next_edge=F.lead("edge").over(edge_window),
            ),
        )
        .where("count > 0")
        .withColumn("days", F.explode(F.sequence("edge", F.col("next_edge") - 1)))
        .select(
            *group_cols,
            "days",
            "count",
            F.expr("if(days = edge, spells, 0)").alias("spells"),
        )
    )


def _is_execution() -> Column:
    return F.col("card_id") == Card.EXECUTION


def _pace_factor() -> Column:
    return F.when(~_is_execution() & F.isnotnull("pace"), F.col("pace")).otherwise(1.0)


def _count_cards_passed_as_of(day: Column) -> Column:
    return count_cards_passed("cards", lambda card: card.fact_date <= day)


def _build_milestone_situations(
    progress: DataFrame, model: CalibrationConfig
) -> DataFrame:
    """Explode `progress` into one row per milestone, with its stratum as of the row's `day`."""
    day, num_passed = F.col("day"), F.col("passed")
    last_event_date = F.greatest(
        "begun_on", F.array_max(F.filter("cards.fact_date", lambda x: x <= day))
    )
    is_idle = holds(F.datediff(day, last_event_date) > model.stalled_after_days)
    is_stalled = F.when(_is_execution(), F.col("planned_end") <= day).otherwise(
        F.col("is_idle")
    )
    return (
        progress.withColumns(
            {"passed": _count_cards_passed_as_of(day), "is_idle": is_idle}
        )
        .withColumn(
            "after_card_id", zero_if_null(F.get("cards", num_passed - 1).card_id)
        )
        .select("*", F.posexplode_outer("cards").alias("position", "card"))
        .select("*", "card.*")
        .withColumn("is_stalled", is_stalled)
        .withColumn(
            "is_bypassed", (F.col("position") < num_passed) & F.isnull("fact_date")
        )
    )


def _compute_pace_factors(waits: DataFrame, model: CalibrationConfig) -> DataFrame:
    """Estimate each budget holder's wait as a multiple of the typical wait in the same stratum."""
    stratum_window = Window.partitionBy(*CALIBRATION_KEY)
    count = F.col("count")
    log_days = F.col("log_days")
    mean_log_days = F.sum(log_days).over(stratum_window) / F.sum(count).over(
        stratum_window
    )
    weight = F.sum("spells") / (F.sum("spells") + model.pace_prior_weight)
    return (
        waits.where(F.col("has_ended") & ~_is_execution())
        .groupBy("owner_code", *CALIBRATION_KEY)
        .agg(
            *named(
                log_days=F.sum(F.log1p("days") * count),
                count=F.sum(count),
                spells=F.sum("spells"),
            )
        )
        .withColumn("excess", log_days - count * mean_log_days)
        .groupBy("owner_code")
        .agg(F.round(F.exp(weight * F.sum("excess") / F.sum(count)), 4).alias("pace"))
    )


def _ranges(waits_with_pace: DataFrame) -> DataFrame:
    """Return one row per card with the quantiles of its pace-normalized wait in each stratum.

    The coarsest strata come first, and a null key matches any value. There are at most three
    strata per other card, so the result stays small regardless of input size.
    """
    stratum_window = Window.partitionBy(*CALIBRATION_KEY)
    days = F.col("days")
    count = F.col("count")
    at_risk = F.sum("seen").over(stratum_window.orderBy(days.desc()))
    grouping_sets = [[*CALIBRATION_KEY[:size], "days"] for size in (3, 2, 1)]
    event_count = zero_if_null(F.sum(F.when(F.col("has_ended"), count)))
    survival_curves = (
        waits_with_pace.withColumn("days", F.rint(days / _pace_factor()))
        .groupingSets(grouping_sets, *CALIBRATION_KEY, "days")
        .agg(*named(seen=F.sum(count), ended=event_count, spells=F.sum("spells")))
        .withColumn("stayed", 1 - F.col("ended") / at_risk)
        .withColumn(
            "share_ended", 1 - F.product("stayed").over(stratum_window.orderBy(days))
        )
    )
    # Fall back to the longest observed wait if the curve never reaches a quantile.
    quantiles = {
        name: F.coalesce(
            F.min(F.when(F.col("share_ended") >= probability, days)), F.max(days)
        )
        for name, probability in QUANTILES.items()
    }
    stratum_stats = F.struct(*CALIBRATION_KEY[1:], "observations", *QUANTILES)
    return (
        survival_curves.groupBy(*CALIBRATION_KEY)
        .agg(*named(observations=F.sum("spells"), **quantiles))
        .groupBy("card_id")
        .agg(F.sort_array(F.collect_list(stratum_stats)).alias("ranges"))
    )


def _add_estimates(
    milestones: DataFrame, calendar: WorkCalendar, today: date, model: CalibrationConfig
) -> DataFrame:
    """Add an `estimate` struct with each milestone's waits and dates, ignoring dependencies on other cards."""

    def matches_stratum(candidate: Column) -> Column:
        return all_of(
            ~holds(candidate[name] != F.col(name)) for name in CALIBRATION_KEY[1:]
        )

    def shrink_to_prior(prior: Column, observed: Column) -> Column:
        weight = observed.observations / (observed.observations + model.prior_weight)
        return F.struct(
            named(
                **{q: prior[q] + weight * (observed[q] - prior[q]) for q in QUANTILES}
            )
        )

    def estimate_date(quantile: str) -> Column:
        days = F.round(F.col("waits")[quantile] * _pace_factor()).cast("int")
        workdays = F.greatest(days, F.lit(1))
        fallback_date = F.date_add(now, F.ceil(workdays * DAYS_PER_WORKDAY).cast("int"))
        workday_date = F.coalesce(calendar.after(workdays, now), fallback_date)
        execution_date = F.greatest(
            F.date_add(F.greatest("planned_end", now), days), F.date_add(now, 1)
        )
        forecast_date = F.when(_is_execution(), execution_date).otherwise(workday_date)
        return F.coalesce("fact_date", F.when(~is_bypassed, forecast_date))

    now = F.lit(today)
    is_bypassed = F.col("is_bypassed")
    completed_cards = F.filter("cards", lambda card: card.fact_date.isNotNull())
    awaits_signing = _is_execution() & ~F.array_contains(
        completed_cards.card_id, Card.CONTRACT_SIGNED
    )
    post_signing_stratum = {
        "after_card_id": F.when(awaits_signing, Card.CONTRACT_SIGNED).otherwise(
            F.col("after_card_id")
        ),
        "is_stalled": F.col("is_stalled") & ~awaits_signing,
    }
    rule_wait = F.when(_is_execution(), 0).otherwise(
        zero_if_null(calendar.between(now, F.col("rule_date")))
    )
    rule_prior = F.struct(
        named(**{q: rule_wait * multiple for q, multiple in RULE_MULTIPLES.items()})
    )
    card_observations, observations = (
        zero_if_null(F.get("fitting", level).observations) for level in (0, 2)
    )
    basis = (
        F.when(is_bypassed, "bypassed")
        .when(observations >= model.prior_weight, "learned")
        .when(card_observations >= model.prior_weight, "pooled")
        .otherwise("rule")
    )
    metadata_cols = named(
        awaits_signing=awaits_signing, basis=basis, observations=observations
    )
    date_cols = named(**{quantile: estimate_date(quantile) for quantile in QUANTILES})
    return (
        milestones.where(F.isnotnull("rule_date") | (F.col("fact_date") > now))
        .withColumns(post_signing_stratum)
        .withColumn("fitting", F.filter("ranges", matches_stratum))
        .withColumn(
            "waits",
            F.coalesce(F.aggregate("fitting", rule_prior, shrink_to_prior), rule_prior),
        )
        .withColumn(
            "estimate",
            F.struct(
                "position", "card_id", "rule_date", "waits", *metadata_cols, *date_cols
            ),
        )
    )


def _enforce_anchor_order(
    estimates: Column, anchors: dict[Card, frozenset[int]]
) -> Column:
    """Clamp each card's dates to no earlier than its anchors', and forecast unsigned contracts from signing."""

    def append_estimate(acc: Column, estimate: Column) -> Column:
        def is_anchor(other: Column) -> Column:
            return any_of(
                (estimate.card_id == card) & other.card_id.isin(*ids)
                for card, ids in anchors.items()
            )

        def clamp_to_anchors(anchor_estimates: Column) -> Column:
            execution_dates = _estimate_execution_dates(
                F.get(anchor_estimates, 0), estimate.waits
            )
            adjusted, lower_bound = estimate, F.lit(None)
            for quantile in QUANTILES:
                day = F.coalesce(
                    F.when(estimate.awaits_signing, execution_dates[quantile]),
                    estimate[quantile],
                )
                lower_bound = F.greatest(
                    day, F.array_max(anchor_estimates[quantile]), lower_bound
                )
                adjusted = adjusted.withField(
                    quantile, F.when(estimate[quantile].isNotNull(), lower_bound)
                )
            return adjusted

        return F.array_append(acc, let(F.filter(acc, is_anchor), clamp_to_anchors))

    return F.aggregate(estimates, F.slice(estimates, 1, 0), append_estimate)


def _estimate_execution_dates(signing: Column, overruns: Column) -> dict[str, Column]:
    """Add duration and overrun to the signing date. The two uncertainties are independent, so add in quadrature."""
    likely = F.date_add(
        signing.likely, F.col("contract_days") + F.round(overruns.likely).cast("int")
    )

    def compute_margin(quantile: str) -> Column:
        deviations = (
            F.datediff(signing[quantile], signing.likely),
            overruns[quantile] - overruns.likely,
        )
        return F.round(F.hypot(*deviations)).cast("int")

    earliest = F.date_sub(likely, compute_margin("earliest"))
    latest = F.date_add(likely, compute_margin("latest"))
    return {"earliest": earliest, "likely": likely, "latest": latest}
