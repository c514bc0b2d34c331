"""Music store revenue, overall and by location and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count_distinct, desc, lit

from tillsight.functions.numbers import safe_divide, total
from tillsight.operators.frames import unpivot_series, with_placeholder_row
from tillsight.operators.ranking import rank_in_summary


def store_report(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, units and customers by dimension and label, with top and bottom ranks. Refunds are deducted."""
    dimensions = {
        "all": lit("all"),
        "country": col("country"),
        "genre": col("genre"),
        "city": concat("city", lit(" ("), "country", lit(")")),
    }
    sales = lines.withColumn("line_value", col("quantity") * col("unit_price"))
    unpivoted_df = unpivot_series(
        sales,
        dimensions,
        keep=["customer_id", "quantity", "line_value"],
        names=("dimension", "label"),
    )
    totals = (
        with_placeholder_row(unpivoted_df, dimension="all", label="all")
        .groupBy("dimension", "label")
        .agg(
            total("line_value").alias("revenue"),
            total("quantity").alias("units"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    return totals.withColumns(
        {
            "revenue_per_unit": safe_divide("revenue", "units"),
            "revenue_per_customer": safe_divide("revenue", "customers"),
            "top_rank": rank_in_summary(desc("revenue"), "label", within=["dimension"]),
            "bottom_rank": rank_in_summary("revenue", "label", within=["dimension"]),
        }
    )
