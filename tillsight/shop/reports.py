"""Shop sales reports by time, city and product, and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, desc, greatest, least, size

from tillsight.functions.numbers import safe_divide
from tillsight.operators.baskets import (
    build_basket_chunks,
    count_ordered_pairs,
    merge_basket_chunks,
)
from tillsight.operators.frames import unpivot_series
from tillsight.operators.ranking import top_rows

DIMENSIONS = ("month", "hour", "city", "product")


def sum_as_decimal(column: str) -> Column:
    """Sum a monetary column as decimals, so the result does not depend on row order."""
    return F.sum(col(column).cast("decimal(38,10)"))


def aggregate_sales_by_dimension(sales: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and sales by month number, hour, city and product. Average price is per line."""
    preaggregated = sales.groupBy(*DIMENSIONS, "price_each").agg(
        count("*").alias("line_count"), F.sum("quantity_ordered").alias("quantity")
    )
    price = col("price_each")
    subtotals = preaggregated.withColumns(
        {"price_sum": price * col("line_count"), "sales": price * col("quantity")}
    )
    labels = {name: col(name).cast("string") for name in DIMENSIONS}
    return (
        unpivot_series(
            subtotals,
            labels,
            ["line_count", "quantity", "price_sum", "sales"],
            ("dimension", "label"),
        )
        .groupBy("dimension", "label")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            sum_as_decimal("price_sum").alias("price_sum"),
            sum_as_decimal("sales").alias("sales"),
        )
        .withColumn("avg_price", safe_divide("price_sum", "line_count"))
    )


def filter_multi_line_orders(sales: DataFrame) -> DataFrame:
    """Return all lines that belong to orders with more than one line."""
    # Anti-join single-line orders on row_seq to avoid skew: joining on order_id would send a huge order to one task.
    orders = sales.groupBy("order_id").agg(
        F.min("row_seq").alias("row_seq"), count("*").alias("lines")
    )
    return sales.join(orders.filter(col("lines") == 1), "row_seq", "left_anti")


def baskets(sales: DataFrame) -> DataFrame:
    """Return each multi-line order's products in file order, as an array and as a comma-separated string."""
    orders = merge_basket_chunks(
        build_basket_chunks(sales, "order_id", "product", "row_seq"), "order_id"
    )
    return orders.filter(size("items") > 1).select(
        "order_id",
        size("items").cast("bigint").alias("line_count"),
        col("items").alias("products"),
        array_join("items", ",").alias("basket"),
    )


def find_frequent_pairs(
    sales: DataFrame, top_n: int = 10, ignore_order: bool = False
) -> DataFrame:
    """Return the most frequent product pairs within orders. (A, B) and (B, A) are distinct unless `ignore_order`."""
    pairs = count_ordered_pairs(sales, "order_id", "product", "row_seq")
    if ignore_order:
        item_columns = ("first_item", "second_item")
        pairs = pairs.groupBy(least(*item_columns), greatest(*item_columns)).sum(
            "pair_count"
        )
    pairs = pairs.toDF("first_product", "second_product", "pair_count")
    return top_rows(
        pairs, [desc("pair_count"), "first_product", "second_product"], top_n
    )
