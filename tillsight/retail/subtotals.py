"""Monthly subtotals of the fact table, and the dimension measures derived from them.

Each subtotal is a sum, minimum or maximum, so dimension rows can be recomputed without scanning the fact table.
Order counts are the exception, since an invoice can span months; a merge adjusts them for inserts and deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from tillsight.functions.numbers import divide_amount
from tillsight.sources.warehouse import BY_CUSTOMER, BY_INVOICE, BY_PRODUCT


def monthly_subtotals(facts: DataFrame) -> dict[str, DataFrame]:
    """Build the warehouse subtotal tables from fact rows covering complete months."""
    first_id = F.min("transaction_id").alias("first_id")
    revenue = F.sum("total_price").alias("revenue")
    return {
        BY_INVOICE: facts.groupBy("year_month", "invoice_no").agg(
            F.max("transaction_id").alias("last_id"), revenue
        ),
        BY_CUSTOMER: facts.groupBy("year_month", "customer_id", "country").agg(
            first_id,
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            revenue,
            count("total_price").alias("valued_lines"),
        ),
        BY_PRODUCT: facts.groupBy("year_month", "stock_code", "description").agg(
            first_id,
            F.sum("quantity").alias("items"),
            revenue,
            F.sum("unit_price").alias("price_sum"),
            count("unit_price").alias("priced_lines"),
        ),
    }


def first_non_null(column: str) -> Column:
    """Return an aggregate expression for the non-null value with the lowest ``first_id``."""
    return min_by(column, when(col(column).isNotNull(), col("first_id"))).alias(column)


def customer_measures(subtotals: DataFrame) -> DataFrame:
    """Compute all customer dimension columns except the order count."""
    return subtotals.groupBy("customer_id").agg(
        first_non_null("country"),
        F.min("first_purchase").alias("first_purchase_date"),
        F.max("last_purchase").alias("last_purchase_date"),
        F.sum("revenue").alias("total_revenue"),
        divide_amount(F.sum("revenue"), F.sum("valued_lines")).alias("avg_order_value"),
    )


def product_measures(subtotals: DataFrame) -> DataFrame:
    """Compute all product dimension columns except the order count."""
    return subtotals.groupBy("stock_code").agg(
        first_non_null("description"),
        divide_amount(F.sum("price_sum"), F.sum("priced_lines")).alias(
            "avg_unit_price"
        ),
        F.sum("items").alias("total_quantity_sold"),
        F.sum("revenue").alias("total_revenue"),
    )
