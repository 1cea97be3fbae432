"""Aggregate monetary values by type and determine each purchase's effective price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.codes import CodeBook
from tenderline.functions.columns import zero_if_null
from tenderline.sources.tables import Tables
from tenderline.vocabulary import COST_ESTIMATE, FORECAST_PRICE, PLAN_PRICE

MONEY_TYPE = "decimal(38,8)"
PRICES = (PLAN_PRICE, FORECAST_PRICE)


def aggregate_amounts(financial_values: DataFrame, codes: CodeBook) -> DataFrame:
    """Return one row of totals per `purchase_id` that has a price or a cost estimate.

    The totals are exact sums over active configs, and null rather than 0 when there are no values. `amount`
    is the total of the most recently changed price, with ties going to the plan price, and `start_date`
    is the date of that change. `has_price` also counts prices under deleted configs.
    """
    active_configs = codes.configs.live()
    is_plan = active_configs.named(PLAN_PRICE).contains()
    is_forecast = active_configs.named(FORECAST_PRICE).contains()
    is_estimate = active_configs.named(COST_ESTIMATE).contains()
    money_value = F.col("money_value")
    changed_at = F.col("changed_at")

    plan_total = F.sum(F.when(is_plan, money_value))
    forecast_total = F.sum(F.when(is_forecast, money_value))
    last_changed_at = F.max(F.when(is_plan | is_forecast, changed_at))
    is_plan_latest = F.max(F.when(is_plan, changed_at)) == last_changed_at
    return (
        financial_values.where(codes.configs.named(*PRICES, COST_ESTIMATE).contains())
        .groupBy(F.col("activity_id").alias("purchase_id"))
        .agg(
            plan_total.alias("plan_total"),
            forecast_total.alias("forecast_total"),
            F.sum(F.when(is_estimate, money_value)).alias("estimate_total"),
            F.count_if(is_plan | is_forecast | is_estimate).alias("value_rows"),
            F.bool_or(codes.configs.named(*PRICES).contains()).alias("has_price"),
            is_plan_latest.alias("plan_governs"),
            F.when(is_plan_latest, plan_total)
            .otherwise(forecast_total)
            .alias("amount"),
            F.to_date(last_changed_at).alias("start_date"),
        )
    )


def get_purchases_with_amounts(tables: Tables) -> DataFrame:
    """Return every purchase with the columns of `aggregate_amounts`, null where it has no amounts."""
    return tables.purchase.join(
        aggregate_amounts(tables.financial_value, tables.codes), "purchase_id", "left"
    )


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of `amount` over a group, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)
