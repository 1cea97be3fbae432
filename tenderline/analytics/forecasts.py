"""Reports on stored forecasts: upcoming workload, accuracy and drift."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import (
    constant_array,
    holds,
    named,
    zero_if_null,
    translate,
)
from tenderline.functions.dates import plan_distance, plan_indication
from tenderline.functions.purchases import is_single_supplier
from tenderline.operators.amounts import sum_money, get_purchases_with_amounts
from tenderline.operators.headers import get_purchase_states
from tenderline.operators.history import (
    MILESTONE_KEY,
    VERSION_ORDER,
    get_current_facts,
    get_dated_forecasts,
    get_latest_estimates,
    filter_by_cards,
)
from tenderline.operators.sequences import add_previous_row
from tenderline.operators.skew import salted_lookup_join
from tenderline.plans.rules import FIXED_LEAD_TIMES
from tenderline.sources.tables import Tables
from tenderline.vocabulary import FORECAST, MILLION, Card


def compute_forecast_accuracy(history: DataFrame) -> DataFrame:
    """Summarize errors in calendar days, by card and horizon, for forecasts with a known actual date.

    Errors are pre-aggregated into a histogram, so the memory used by the exact median scales with
    distinct error values rather than rows.
    """
    days_ahead = F.datediff("estimated_date", F.to_date("created_at"))
    horizon = (
        F.when(days_ahead <= 7, "week")
        .when(days_ahead <= 30, "month")
        .otherwise("longer")
    )
    histogram = (
        salted_lookup_join(
            get_dated_forecasts(history).where("created_at IS NOT NULL"),
            get_current_facts(history),
            MILESTONE_KEY,
        )
        .groupBy(
            "card_id",
            *named(horizon=horizon, error=F.datediff("fact_date", "estimated_date")),
        )
        .count()
    )
    error, count = F.col("error"), F.col("count")
    return histogram.groupBy("card_id", "horizon").agg(
        F.sum(count).alias("forecasts"),
        (F.sum(error * count) / F.sum(count)).alias("mean_error"),
        (F.sum(F.abs(error) * count) / F.sum(count)).alias("mean_abs_error"),
        F.percentile(F.abs(error), 0.5, count).alias("median_abs_error"),
        (F.sum(F.when(F.abs(error) <= 3, count).otherwise(0)) / F.sum(count)).alias(
            "share_within_3"
        ),
    )


def compute_forecast_drift(history: DataFrame) -> DataFrame:
    """Measure how often and how far the forecast date changed between versions, per purchase and card."""
    forecasts = get_dated_forecasts(history).select(
        *MILESTONE_KEY, *VERSION_ORDER, "estimated_date"
    )
    drift_days = F.datediff("estimated_date", "previous.estimated_date")
    first_date = F.max(F.when(F.isnull("previous"), F.col("estimated_date")))
    net_days = zero_if_null(F.sum(drift_days)).cast("int")
    return (
        add_previous_row(forecasts, MILESTONE_KEY, VERSION_ORDER, ["estimated_date"])
        .groupBy(*MILESTONE_KEY)
        .agg(
            F.count("*").alias("versions"),
            first_date.alias("first_date"),
            F.date_add(first_date, net_days).alias("last_date"),
            net_days.alias("net_days"),
            F.count_if(drift_days > 0).alias("postponements"),
            F.count_if(drift_days < 0).alias("advances"),
            F.greatest(F.max(drift_days), F.lit(0)).alias("largest_slip"),
        )
    )


def compute_plan_deviations(tables: Tables) -> DataFrame:
    """Compare the stored notice and execution dates with each purchase's current planned dates."""
    estimated_date = F.col("estimated_date")
    plan_date = (
        F.when(F.col("card_id") == Card.NOTICE_PUBLISHED, F.col("limit_date"))
        .when(
            F.col("date_type") == FORECAST,
            F.coalesce("contract_end_date", "execution_date"),
        )
        .otherwise(F.col("execution_date"))
    )
    return (
        get_latest_estimates(filter_by_cards(tables.forecast_history, *v.PLANNED_CARDS))
        .join(tables.purchase, "purchase_id")
        .where(plan_date.isNotNull())
        .select(
            *MILESTONE_KEY,
            "date_type",
            plan_date.alias("plan_date"),
            estimated_date,
            plan_indication(estimated_date, plan_date).alias("indication"),
            plan_distance(estimated_date, plan_date).alias("deviation_days"),
        )
    )


def compute_committee_coverage(tables: Tables) -> DataFrame:
    """Return externally supplied committee dates and flag high-value purchases that are missing one."""
    committee_dates = get_latest_estimates(
        filter_by_cards(tables.forecast_history, *v.COMMITTEE_CARDS)
    )
    is_missing = F.isnull("estimated_date")
    return (
        get_purchases_with_amounts(tables)
        .select(
            "purchase_id",
            "amount",
            F.explode(constant_array(v.COMMITTEE_CARDS, "int")).alias("card_id"),
        )
        .join(committee_dates, list(MILESTONE_KEY), "left")
        .where(~is_missing | (F.col("amount") >= 3 * MILLION))
        .select(
            *MILESTONE_KEY,
            "date_type",
            "estimated_date",
            is_missing.alias("is_missing"),
        )
    )


def compute_weekly_load(tables: Tables, today: date) -> DataFrame:
    """Aggregate forecast purchase counts and amounts by milestone and week.

    Overdue purchases roll forward into the first week.
    """
    is_cancelled = holds(tables.codes.is_state(*v.CANCELLED_PURCHASE_STATES))
    purchases = get_purchases_with_amounts(tables).join(
        get_purchase_states(tables), "purchase_id", "left"
    )
    due_date = F.col("estimated_date")
    return (
        get_latest_estimates(tables.forecast_history)
        .where(F.col("date_type") == FORECAST)
        .join(purchases.where(~is_cancelled), "purchase_id")
        .groupBy(
            "card_id",
            F.trunc(tables.calendar.bump(due_date, today), "week").alias("week_start"),
        )
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(due_date <= today).alias("overdue"),
            sum_money("amount").alias("total_amount"),
        )
    )


def summarize_late_notices(tables: Tables) -> DataFrame:
    """Roll up late tender notices and their amounts by budget holder and method, with subtotals by `level`."""
    notices = get_latest_estimates(
        filter_by_cards(tables.forecast_history, Card.NOTICE_PUBLISHED)
    )
    delay_days = F.datediff(
        F.coalesce("publishing_date", "estimated_date"), "limit_date"
    )
    measures = {
        "purchases": F.count("*"),
        "late_purchases": F.count_if(delay_days > 0),
        "late_amount": sum_money(F.when(delay_days > 0, F.col("amount"))),
        "mean_late_days": F.avg(F.when(delay_days > 0, delay_days)),
    }
    level = 2 - F.grouping("owner_code") - F.grouping("placing_method")
    return (
        get_purchases_with_amounts(tables)
        .join(notices, "purchase_id", "left")
        .where(~is_single_supplier() & delay_days.isNotNull())
        .rollup("owner_code", "placing_method")
        .agg(*named(level=level.cast("int"), **measures))
        .select("level", "owner_code", "placing_method", *measures)
    )


def compute_observed_lead_times(tables: Tables, prior_weight: int = 10) -> DataFrame:
    """Compute actual working days per budget holder for steps that have a fixed lead time in the rules.

    `learned_days` is shrunk towards the mean across all budget holders using `prior_weight`
    pseudo-observations, which avoids extreme estimates for holders with few purchases.
    """
    cards = sorted(
        {*FIXED_LEAD_TIMES, *(anchor for anchor, _ in FIXED_LEAD_TIMES.values())}
    )
    actual_dates = {
        card: F.max(F.when(F.col("card_id") == card, F.col("fact_date")))
        for card in cards
    }
    steps = [
        F.struct(
            named(
                card_id=F.lit(card),
                began=actual_dates[anchor],
                ended=actual_dates[card],
            )
        )
        for card, (anchor, _) in FIXED_LEAD_TIMES.items()
    ]
    rule_days = translate(
        F.col("card_id"),
        {card: days for card, (_, days) in FIXED_LEAD_TIMES.items()},
        "int",
    )
    owner_stats = (
        get_current_facts(filter_by_cards(tables.forecast_history, *cards))
        .groupBy("purchase_id")
        .agg(F.array(steps).alias("steps"))
        .join(tables.purchase, "purchase_id")
        .select("owner_code", F.inline("steps"))
        .where("ended >= began")
        .groupBy("card_id", "owner_code", rule_days.alias("rule_days"))
        .agg(
            F.count("*").alias("observations"),
            F.sum(tables.calendar.between(F.col("began"), F.col("ended"))).alias(
                "total"
            ),
        )
    )
    total_days = F.col("total")
    observations = F.col("observations")
    card_window = Window.partitionBy("card_id")
    prior_mean = F.sum(total_days).over(card_window) / F.sum(observations).over(
        card_window
    )
    smoothed_mean = (total_days + prior_weight * prior_mean) / (
        observations + prior_weight
    )
    return owner_stats.withColumns(
        {"mean_days": total_days / observations, "learned_days": smoothed_mean}
    ).drop("total")
