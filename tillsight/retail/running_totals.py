"""Incremental aggregates per customer and country, and the churn features derived from them.

Every aggregate is a sum, minimum or maximum. Distinct invoice and product counts are also sums, because each
(customer, invoice) or (customer, product) pair is counted only on its first occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, when

from tillsight.functions.dates import elapsed_days
from tillsight.functions.numbers import divide_amount, safe_divide
from tillsight.operators.frames import prepend_labels, alias_columns, union_by_name
from tillsight.retail import churn

_KEYS = ("customer_id", "country")
_COLUMNS_BY_AGGREGATE = {
    F.sum: ("lines", "orders", "products", "items", "revenue", "squares"),
    F.min: ("first_id", "first_purchase", "min_line_value"),
    F.max: ("last_purchase", "max_line_value"),
}


def _merge_aggregates() -> list[Column]:
    return [
        aggregate(name).alias(name)
        for aggregate, names in _COLUMNS_BY_AGGREGATE.items()
        for name in names
    ]


def entries(
    lines: DataFrame,
    sequence_key: Column,
    new_invoices: DataFrame,
    new_products: DataFrame,
) -> DataFrame:
    """Build delta rows from a batch of lines and its first-seen pairs. `sequence_key` gives the global line order."""
    line_value = col("total_price")
    invoice_date = col("invoice_date")
    measures = {
        "items": col("quantity"),
        "squares": line_value.cast("double") ** 2,
        "first_id": sequence_key,
    }
    measures |= dict.fromkeys(
        ("revenue", "min_line_value", "max_line_value"), line_value
    )
    measures |= dict.fromkeys(("first_purchase", "last_purchase"), invoice_date)
    return union_by_name(
        [
            prepend_labels(lines.select(*_KEYS, *alias_columns(measures)), lines=1),
            prepend_labels(new_invoices.select("customer_id"), orders=1),
            prepend_labels(new_products.select("customer_id"), products=1),
        ]
    )


def merge_totals(*dfs: DataFrame) -> DataFrame:
    """Merge delta rows from `entries` with existing totals."""
    return union_by_name(dfs).groupBy(*_KEYS).agg(*_merge_aggregates())


def churn_features(totals: DataFrame) -> DataFrame:
    """Compute churn features from stored totals, equivalent to `churn.features` on the underlying lines."""
    customers = totals.groupBy("customer_id").agg(*_merge_aggregates())
    mean = divide_amount("revenue", "lines")
    line_count = col("lines")
    variance = greatest(
        safe_divide(col("squares") - line_count * mean**2, line_count - 1), lit(0.0)
    )
    derived_columns = {
        "mean_line_value": mean,
        "line_value_std": when(
            col("min_line_value") < col("max_line_value"), sqrt(variance)
        ),
        "lifespan_days": elapsed_days(col("first_purchase"), col("last_purchase")),
    }
    return churn.build_features_from_rollups(
        customers.withColumns(derived_columns), totals
    )
