"""Parse and validate raw rows from monthly order files to produce typed sales records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, hour, minute, month, trim

from tillsight.functions import parsing
from tillsight.functions.conditions import all_not_null, first_failed_rule
from tillsight.functions.text import city_label
from tillsight.operators.frames import with_columns_no_pushdown
from tillsight.schemas import SHOP_HEADERS

TEXT_COLUMNS = tuple(SHOP_HEADERS.values())

# Concatenated files contain repeated header rows, whose date field is "Order Date".
HEADER_PREFIX = "Or"


def _build_typed_columns() -> dict[str, Column]:
    timestamp_formats = (parsing.MONTH_FIRST_SHORT_YEAR, parsing.MONTH_FIRST_PADDED)
    return {
        "quantity_ordered": parsing.parse_integer(
            col("quantity_ordered"), zero_fraction=False
        ),
        "price_each": parsing.parse_double(col("price_each"), exponent=False),
        "order_date": parsing.parse_timestamp(trim("order_date"), *timestamp_formats),
    }


def get_rejected_rows(raw_lines: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their original values and a rejection ``reason``."""
    rules = {
        "incomplete": all_not_null(TEXT_COLUMNS),
        "repeated_header": ~col("order_date").startswith(HEADER_PREFIX),
        **{
            f"unparsable_{name}": value.isNotNull()
            for name, value in _build_typed_columns().items()
        },
    }
    return raw_lines.withColumn("reason", first_failed_rule(rules)).dropna(
        subset="reason"
    )


def prepare_sales(raw_lines: DataFrame) -> DataFrame:
    """Parse the rows not in `get_rejected_rows`, and add the sales amount, time parts and city."""
    # Repeated headers fail date parsing, so they need no separate filter.
    parsed = with_columns_no_pushdown(
        raw_lines.drop("source_file"), _build_typed_columns()
    ).dropna(subset=TEXT_COLUMNS)
    return parsed.withColumns(
        {
            "sales": col("quantity_ordered") * col("price_each"),
            "month": month("order_date"),
            "hour": hour("order_date"),
            "minute": minute("order_date"),
            "city": city_label(col("purchase_address")),
        }
    )
