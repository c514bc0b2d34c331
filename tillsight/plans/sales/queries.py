"""Retail sales by product, period and market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.customers import KEY_FINDINGS, explore_lines
from tillsight.operators.cooccurrence import top_cooccurring_items
from tillsight.operators.frames import cast_decimals_to_double
from tillsight.retail import periods
from tillsight.sources.inputs import TRANSACTIONS, read_transactions, get_table_path
from tillsight.sources.scratch import materialize, new_scratch_dir


def retail_exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of key findings on revenue, customers, timing, markets and products."""
    reports = explore_lines(
        spark,
        get_table_path(data_dir, TRANSACTIONS),
        new_scratch_dir(spark, "exploration"),
    )
    return cast_decimals_to_double(reports.read(KEY_FINDINGS))


def product_basket_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten products that most often co-occur with it on an invoice."""
    cooccurrences = top_cooccurring_items(
        read_transactions(spark, data_dir), basket="invoice_no", item="stock_code"
    )
    return cooccurrences.withColumnsRenamed(
        {"item": "stock_code", "partner": "partner_code"}
    )


def monthly_metrics_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue, customers, orders and products, with month-over-month and year-over-year growth."""
    return cast_decimals_to_double(
        periods.with_growth(periods.monthly_metrics(read_transactions(spark, data_dir)))
    )


def metric_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, customers and orders by day, week and month."""
    return cast_decimals_to_double(
        periods.time_series(read_transactions(spark, data_dir))
    )


def approx_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of customers, orders and products by week, by month and overall."""
    return cast_decimals_to_double(
        periods.estimated_time_series(read_transactions(spark, data_dir))
    )


def weekday_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by weekday and by hour, identifying the busiest and slowest of each."""
    return cast_decimals_to_double(
        periods.weekday_hour_metrics(read_transactions(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained customers by first-purchase month and time since first purchase."""
    return periods.cohort_counts(read_transactions(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full cohort matrix: each cohort's size and an array of customer counts per 30-day period."""
    return periods.cohort_arrays(cohort_retention(spark, data_dir))


def cohort_calendar_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide matrix of customer counts for each cohort's first and subsequent calendar months."""
    counts = periods.cohort_counts(
        read_transactions(spark, data_dir), calendar_months=True
    )
    return periods.cohort_matrix(materialize(counts))
