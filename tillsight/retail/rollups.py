"""Customer- and product-level rollups of invoice lines, used by nearly every retail analysis.

Each rollup exposes all measures, and callers select the ones they need. The measures are computed in separate
aggregations and joined on the grouping key for two reasons. First, the joins need no shuffle, and Spark prunes
aggregations whose columns are unused. Second, a single aggregation with two distinct counts and a string value
would triple the rows and sort them all, whereas these remain hash aggregations. No step collects all lines for
one key, which limits skew: a customer with a third of all lines costs no more than their distinct invoices do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, stddev_samp

from tillsight.functions.dates import elapsed_days, timestamp_literal
from tillsight.functions.numbers import divide_amount, mean, has_variation
from tillsight.sources.scratch import materialize

PURCHASE_MEASURES = (
    "orders",
    "revenue",
    "first_purchase",
    "last_purchase",
    "lifespan_days",
)


def _first_value_per_key(
    lines: DataFrame, key: str, column: str, alias: str
) -> DataFrame:
    """Return the value of `column` from the line with the lowest ``transaction_id`` for each key."""
    first_occurrences = lines.groupBy(key, column).agg(
        F.min("transaction_id").alias("first_id")
    )
    return first_occurrences.groupBy(key).agg(min_by(column, "first_id").alias(alias))


def _distinct_count(lines: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    return lines.groupBy(key).agg(count_distinct(column).alias(alias))


def customer_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per customer. Orders are distinct invoices; country is the first non-null value stored."""
    lines = lines.dropna(subset="customer_id")
    totals = lines.groupBy("customer_id").agg(
        count_distinct("invoice_no").alias("orders"),
        F.sum("total_price").alias("revenue"),
        F.sum("quantity").alias("items"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        mean("total_price").alias("mean_line_value"),
        (stddev_samp("total_price") * has_variation("total_price").cast("int")).alias(
            "line_value_std"
        ),
        F.min("total_price").alias("min_line_value"),
        F.max("total_price").alias("max_line_value"),
    )
    product_counts = _distinct_count(lines, "customer_id", "stock_code", "products")
    countries = _first_value_per_key(
        lines.dropna(subset="country"), "customer_id", "country", "country"
    )
    return (
        totals.join(product_counts, "customer_id", "left")
        .join(countries, "customer_id", "left")
        .withColumn(
            "lifespan_days", elapsed_days(col("first_purchase"), col("last_purchase"))
        )
        .withColumn("mean_invoice_value", divide_amount("revenue", "orders"))
    )


def product_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per stock code, including its first description and its first non-null description."""
    lines = lines.dropna(subset="stock_code")
    totals = lines.groupBy("stock_code").agg(
        count_distinct("invoice_no").alias("orders"),
        F.sum("total_price").alias("revenue"),
        F.sum("quantity").alias("items"),
        mean("unit_price").alias("mean_price"),
        mean("quantity").alias("mean_quantity"),
        F.min("invoice_date").alias("first_sale"),
        F.max("invoice_date").alias("last_sale"),
    )
    lines_with_description = lines.dropna(subset="description")
    return (
        totals.join(
            _distinct_count(lines, "stock_code", "customer_id", "customers"),
            "stock_code",
            "left",
        )
        .join(
            _first_value_per_key(
                lines, "stock_code", "description", "first_description"
            ),
            "stock_code",
            "left",
        )
        .join(
            _first_value_per_key(
                lines_with_description, "stock_code", "description", "known_description"
            ),
            "stock_code",
            "left",
        )
    )


def line_value_counts(lines: DataFrame) -> DataFrame:
    """Materialize the ``count`` of each distinct ``total_price``, which is sufficient for distribution statistics."""
    return materialize(lines.groupBy("total_price").count())


def purchase_history(
    lines: DataFrame, measures: Sequence[str] = PURCHASE_MEASURES
) -> DataFrame:
    """Materialize selected `customer_rollup` measures for analyses that scan the customers several times.

    Adds ``observed_until``, the latest purchase timestamp in the table, which serves as the as-of time.
    """
    columns = dict.fromkeys(["customer_id", "last_purchase", *measures])
    history = materialize(customer_rollup(lines).select(*columns))
    latest_purchase = history.agg(F.max("last_purchase")).first()[0]
    return history.withColumn("observed_until", timestamp_literal(latest_purchase))
