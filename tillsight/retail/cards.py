"""Drill-down cards: one row per customer or product, with its metrics and top five entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    lit,
    sort_array,
    struct,
)

from tillsight.operators.frames import prepend_labels, union_by_name
from tillsight.retail import customers, products


def _with_ranked_list(
    cards: DataFrame, ranked_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add each key's top-ranked rows as a sorted array of structs, or an empty array if it has none."""
    entry = struct(*(column for column in ranked_df.columns if column != join_key))
    entries_by_key = ranked_df.groupBy(join_key).agg(
        sort_array(collect_list(entry)).alias(output_col)
    )
    return cards.join(entries_by_key, join_key, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def customer_cards(lines: DataFrame) -> DataFrame:
    """Return each customer's profile with a ``top_products`` array."""
    return _with_ranked_list(
        customers.profiles(lines),
        customers.top_products_per_customer(lines),
        "customer_id",
        "top_products",
    )


def product_cards(lines: DataFrame) -> DataFrame:
    """Return each product's details with a ``top_countries`` array."""
    return _with_ranked_list(
        products.details(lines),
        products.best_markets(lines),
        "stock_code",
        "top_countries",
    )


def flatten_cards(
    customer_cards_df: DataFrame, product_cards_df: DataFrame
) -> DataFrame:
    """Explode both card types into a common schema. A customer card with no entries yields one row with rank 0."""
    customer_rows = customer_cards_df.select(
        "*", explode_outer("top_products").alias("entry")
    ).select(
        col("customer_id").cast("string").alias("card_key"),
        coalesce("entry.rank_no", lit(0)).alias("rank_no"),
        col("country").alias("heading"),
        "total_orders",
        col("total_items").alias("total_quantity"),
        "total_revenue",
        col("entry.stock_code").alias("entry_key"),
        col("entry.description").alias("entry_text"),
        col("entry.total_quantity").cast("double").alias("entry_value"),
    )
    product_rows = product_cards_df.select(
        "*", explode("top_countries").alias("entry")
    ).select(
        col("stock_code").alias("card_key"),
        "entry.rank_no",
        col("description").alias("heading"),
        *("total_orders", "total_quantity", "total_revenue"),
        col("entry.country").alias("entry_key"),
        col("entry.revenue").cast("double").alias("entry_value"),
        col("entry.revenue_pct").alias("entry_pct"),
    )
    return union_by_name(
        [
            prepend_labels(customer_rows, kind="customer"),
            prepend_labels(product_rows, kind="product"),
        ]
    )
