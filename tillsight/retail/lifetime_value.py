"""Customer lifetime value (CLV): historical revenue and projections based on purchase rate."""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillsight.functions.conditions import first_match, category_position
from tillsight.functions.dates import elapsed_days, timestamp_literal
from tillsight.functions.numbers import divide_amount, safe_divide
from tillsight.operators.quantiles import exact_quantiles

HORIZON_MONTHS = 12
MONTHLY_DISCOUNT_RATE = 0.01
DAYS_PER_MONTH = 30

# Lower-bound quantile of predicted CLV for each tier, highest first.
TIER_QUANTILES = {
    "High Value": 0.9,
    "Medium-High Value": 0.75,
    "Medium Value": 0.5,
    "Low-Medium Value": 0.25,
}
TOP_TIER, BOTTOM_TIER = "High Value", "Low Value"


def historic_value(history: DataFrame) -> DataFrame:
    """Return each customer's revenue to date. Average order value is calculated per invoice."""
    return history.select(
        "customer_id",
        col("revenue").alias("historic_clv"),
        col("orders").alias("total_orders"),
        "first_purchase",
        "last_purchase",
        col("lifespan_days").alias("customer_lifespan_days"),
        divide_amount("revenue", "orders").alias("avg_order_value"),
    )


def repeat_buyers(history: DataFrame, observation_end: date | None = None) -> DataFrame:
    """Return customers with multiple orders, adding ``repeat_orders``, ``monetary_value`` and ``t_days``.

    ``t_days`` is the number of days from the first purchase to `observation_end`, which defaults to the latest
    purchase in the table. An earlier end date does not filter out later purchases.
    """
    end_timestamp = (
        col("observed_until")
        if observation_end is None
        else timestamp_literal(observation_end)
    )
    return history.filter(col("orders") > 1).withColumns(
        {
            "repeat_orders": col("orders") - 1,
            "monetary_value": divide_amount("revenue", "orders"),
            "t_days": elapsed_days(col("first_purchase"), end_timestamp),
        }
    )


def discount_factors(months: int, rate: float) -> list[float]:
    """Return the present-value discount factor for the end of each month in the horizon."""
    return [(1 + rate) ** -month for month in range(1, months + 1)]


def with_projection(
    buyers: DataFrame,
    months: int = HORIZON_MONTHS,
    discount_rate: float = MONTHLY_DISCOUNT_RATE,
) -> DataFrame:
    """Add ``predicted_clv`` to `repeat_buyers`: discounted revenue at a constant purchase rate and order value."""
    purchase_rate = safe_divide("repeat_orders", "t_days", default=0)
    purchases = purchase_rate * (months * DAYS_PER_MONTH)
    revenue = purchases * col("monetary_value")
    return buyers.withColumns(
        {
            "purchase_rate": purchase_rate,
            "predicted_purchases": purchases,
            "predicted_revenue": revenue,
            "predicted_clv": revenue * fmean(discount_factors(months, discount_rate)),
        }
    )


def projected(history: DataFrame) -> DataFrame:
    """Return the repeat buyers in a purchase history, with their 12-month CLV projection."""
    return with_projection(repeat_buyers(history))


def value_tier(buyers: DataFrame) -> Column:
    """Return an expression that assigns a tier using the exact quantiles of ``predicted_clv`` in `buyers`."""
    clv = col("predicted_clv")
    thresholds = exact_quantiles(buyers, clv, list(TIER_QUANTILES.values()))
    return first_match(
        {
            tier: clv >= threshold.upper
            for tier, threshold in zip(TIER_QUANTILES, thresholds)
        },
        BOTTOM_TIER,
    )


def build_value_tiers(history: DataFrame) -> DataFrame:
    """Project CLV for repeat buyers and add their tier as ``value_segment``."""
    buyers = projected(history)
    return buyers.withColumn("value_segment", value_tier(buyers))


def tier_summary(buyers: DataFrame) -> DataFrame:
    """Aggregate customer count and predicted CLV by tier; ``tier_no`` is 1 for the highest tier."""
    return buyers.groupBy("value_segment").agg(
        category_position(col("value_segment"), [*TIER_QUANTILES, BOTTOM_TIER]).alias(
            "tier_no"
        ),
        count("*").alias("num_customers"),
        F.sum("predicted_clv").alias("total_predicted_clv"),
        avg("predicted_clv").alias("avg_predicted_clv"),
        F.min("predicted_clv").alias("min_clv"),
        F.max("predicted_clv").alias("max_clv"),
    )
