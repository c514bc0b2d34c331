"""Shop sales reports and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.shop import SALES, prepare_shop_files
from tillsight.operators.frames import cast_decimals_to_double
from tillsight.shop import preparation, reports
from tillsight.sources.inputs import read_table, get_table_path
from tillsight.sources.scratch import new_scratch_dir

TABLE = "shop_order_rows"


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return preparation.prepare_sales(read_table(spark, data_dir, TABLE))


def shop_sales_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid sales rows from the monthly files, adding line value, date/time parts and city."""
    return prepare_shop_files(
        spark, get_table_path(data_dir, TABLE), new_scratch_dir(spark, "shop")
    ).read(SALES)


def shop_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete, header and unparsable rows with their file and rejection reason, for upstream correction."""
    return preparation.get_rejected_rows(read_table(spark, data_dir, TABLE))


def shop_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shop sales by month, city, hour and product."""
    return cast_decimals_to_double(
        reports.aggregate_sales_by_dimension(_load_sales(spark, data_dir))
    )


def multi_line_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows of multi-line orders, for bundle pricing."""
    return reports.filter_multi_line_orders(_load_sales(spark, data_dir))


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product basket for each multi-line order."""
    return reports.baskets(_load_sales(spark, data_dir))


def products_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent product pairs within orders, treating (A, B) and (B, A) as distinct."""
    return reports.find_frequent_pairs(_load_sales(spark, data_dir))


def product_bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent product pairs within orders, regardless of line order."""
    return reports.find_frequent_pairs(_load_sales(spark, data_dir), ignore_order=True)
