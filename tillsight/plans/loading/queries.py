"""Ingestion, cleaning, warehouse loading and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillsight.operators.frames import (
    cast_decimals_to_double,
    prepend_labels,
    union_by_name,
)
from tillsight.retail import customers
from tillsight.sources import warehouse
from tillsight.sources.inputs import (
    RAW_EXPORT,
    RECORDS,
    TRANSACTIONS,
    read_table,
    read_transactions,
    get_table_path,
)
from tillsight.sources.scratch import new_scratch_dir
from tillsight.sources.warehouse import Warehouse

TOP_FIVE_STATEMENTS = {
    "customers": """
        SELECT row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS rank_no,
               string(customer_id) AS entity, country AS detail, total_revenue, total_transactions AS volume
        FROM (SELECT * FROM customers ORDER BY total_revenue DESC, customer_id LIMIT 5)
    """,
    "products": """
        SELECT row_number() OVER (ORDER BY total_revenue DESC, stock_code) AS rank_no,
               stock_code AS entity, description AS detail, total_revenue, total_quantity_sold AS volume
        FROM (SELECT * FROM products ORDER BY total_revenue DESC, stock_code LIMIT 5)
    """,
}
