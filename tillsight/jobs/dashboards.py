"""Jobs that refresh the tables behind the interactive dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillsight.dashboards import garden
from tillsight.dashboards.houses import HouseFilters, sheets
from tillsight.sources.inputs import read_house_sales
from tillsight.sources.versions import Version, create_draft


def refresh_house_dashboard(
    spark: SparkSession,
    sales: str,
    output: str,
    month: date = HouseFilters.month,
    years_built: tuple[int, int] = HouseFilters.years_built,
    living_area: tuple[int, int] = HouseFilters.living_area,
    lot_area: tuple[int, int] = HouseFilters.lot_area,
) -> Version:
    """Publish the filtered tables for all seven house dashboard sheets, atomically replacing the previous version."""
    draft = create_draft(spark, output)
    draft.write_tables(
        sheets(
            read_house_sales(spark, sales),
            HouseFilters(month, years_built, living_area, lot_area),
        )
    )
    return draft.publish()


def refresh_garden_dashboard(
    spark: SparkSession,
    sales: str,
    accounts: str,
    output: str,
    year: int,
    metric: str = "sales",
) -> Version:
    """Publish the garden wholesaler's dashboard tables for a year and a metric: sales, quantity or gross_profit."""
    sales_df = spark.read.parquet(sales)
    accounts_df = spark.read.parquet(accounts)
    year_filter = col("year") == year
    metric_filter = col("metric") == metric
    tables = {
        "headline": garden.headline_figures(sales_df).filter(
            year_filter & metric_filter
        ),
        "countries": garden.country_ranking(sales_df, accounts_df, year, metric),
        "waterfall": garden.variance_waterfall(sales_df, accounts_df, year, metric),
        "product_types": garden.running_by_product_type(sales_df).filter(
            year_filter & metric_filter
        ),
        "accounts": garden.account_profitability(sales_df, accounts_df).filter(
            year_filter
        ),
    }
    draft = create_draft(spark, output)
    draft.write_tables(tables)
    return draft.publish(year=year, metric=metric)
