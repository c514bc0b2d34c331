"""Per-customer views and aggregate metrics for the customer base.

"Average order value" is the mean line value in `dimension` and `summary`, but the mean invoice value in `profiles`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from tillsight.functions.conditions import first_match
from tillsight.functions.numbers import percent, safe_divide, total
from tillsight.operators.ranking import in_top_fraction, top_rows_per_group
from tillsight.retail.rollups import customer_rollup

# Minimum order count and revenue for each segment, in priority order; None means no minimum.
SIMPLE_SEGMENTS = {"VIP": (10, 1000), "Loyal": (5, 500), "Regular": (3, None)}

LOYAL_ORDERS = 5
TOP_CUSTOMER_FRACTION = 0.2
SUMMARY_MEASURES = (
    "num_orders",
    "total_revenue",
    "avg_order_value",
    "customer_lifespan_days",
)


def dimension(lines: DataFrame) -> DataFrame:
    """Build the warehouse's customer dimension."""
    return customer_rollup(lines).select(
        "customer_id",
        "country",
        col("first_purchase").alias("first_purchase_date"),
        col("last_purchase").alias("last_purchase_date"),
        col("orders").alias("total_transactions"),
        col("revenue").alias("total_revenue"),
        col("mean_line_value").alias("avg_order_value"),
    )


def profiles(lines: DataFrame) -> DataFrame:
    """Build a drill-down profile for each customer. A filter on ``customer_id`` is pushed down to the scan."""
    days_per_order = when(
        col("orders") > 1, safe_divide("lifespan_days", "orders")
    ).otherwise(0.0)
    return customer_rollup(lines).select(
        "customer_id",
        "country",
        col("orders").alias("total_orders"),
        col("items").alias("total_items"),
        col("revenue").alias("total_revenue"),
        col("mean_invoice_value").alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        col("products").alias("unique_products"),
        col("lifespan_days").alias("customer_lifespan_days"),
        days_per_order.alias("avg_days_between_orders"),
    )


def summary(lines: DataFrame) -> DataFrame:
    """Compute the summary measures used to compare customers."""
    return customer_rollup(lines).select(
        "customer_id",
        col("orders").alias("num_orders"),
        col("revenue").alias("total_revenue"),
        col("mean_line_value").alias("avg_order_value"),
        "first_purchase",
        "last_purchase",
        col("products").alias("unique_products"),
        "country",
        col("lifespan_days").alias("customer_lifespan_days"),
    )


def with_simple_segment(
    customers: DataFrame,
    segments: Mapping[str, tuple[int, float | None]] = SIMPLE_SEGMENTS,
) -> DataFrame:
    """Add ``segment`` to a customer `summary` using fixed thresholds, falling back to One-Time or Occasional."""
    orders = col("num_orders")
    revenue = col("total_revenue")
    rules = {
        name: (orders >= min_orders)
        & (lit(True) if min_revenue is None else revenue >= min_revenue)
        for name, (min_orders, min_revenue) in segments.items()
    }
    return customers.withColumn(
        "segment", first_match(rules | {"One-Time": orders == 1}, "Occasional")
    )


def top_products_per_customer(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each customer's top products by quantity. Products are keyed by stock code and description."""
    product_quantities = (
        lines.dropna(subset="description")
        .groupBy("customer_id", "stock_code", "description")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    order_by = [desc("total_quantity"), "stock_code", "description"]
    return top_rows_per_group(product_quantities, "customer_id", order_by, top_n)


def buyer_mix(history: DataFrame) -> DataFrame:
    """Compute customer count and revenue for one-time, repeat, loyal and top-20% buyers. The groups overlap."""
    orders = col("orders")
    groups = {
        "one_time": orders == 1,
        "repeat": orders > 1,
        "loyal": orders >= LOYAL_ORDERS,
        "top_fifth": in_top_fraction(
            history, "revenue", "customer_id", TOP_CUSTOMER_FRACTION
        ),
    }
    group_metrics = [
        struct(
            lit(name).alias("buyer_group"),
            count_if(condition).alias("customers"),
            percent(count_if(condition), count("*")).alias("customer_pct"),
            total("revenue", where=condition).alias("revenue"),
            percent(total("revenue", where=condition), F.sum("revenue")).alias(
                "revenue_pct"
            ),
        )
        for name, condition in groups.items()
    ]
    return history.agg(array(*group_metrics).alias("groups")).select(inline("groups"))
