"""Queries that backfill each streaming job from a stored table in micro-batches and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillsight.operators.frames import cast_decimals_to_double
from tillsight.sources.inputs import (
    RAW_EXPORT,
    TRANSACTIONS,
    read_table,
    get_table_path,
)
from tillsight.sources.scratch import new_scratch_dir
from tillsight.streaming.backfill import (
    create_source_from_shop_rows,
    create_source_from_table,
)
from tillsight.streaming.churn_risk import LiveChurnRisk
from tillsight.streaming.files import Landing, StreamingJob, await_all
from tillsight.streaming.retail import LineIntake, LiveCustomers, LiveDailyMetrics
from tillsight.streaming.shop import LiveShopSales


def _run_streaming_job(
    spark: SparkSession, job_type: type[StreamingJob], source: Landing, *inputs: str
) -> DataFrame:
    job = job_type(spark, new_scratch_dir(spark, "stream"), *inputs)
    await_all(job.start(source))
    return cast_decimals_to_double(job.read())


def stream_retail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise accepted and quarantined raw lines by month and outcome."""
    return _run_streaming_job(
        spark,
        LineIntake,
        create_source_from_table(spark, get_table_path(data_dir, RAW_EXPORT)),
    )


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with churn status, upserted on each micro-batch."""
    return _run_streaming_job(
        spark,
        LiveCustomers,
        create_source_from_table(spark, get_table_path(data_dir, TRANSACTIONS)),
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and customers by day and country, updated on each micro-batch."""
    return _run_streaming_job(
        spark,
        LiveDailyMetrics,
        create_source_from_table(spark, get_table_path(data_dir, TRANSACTIONS)),
    )


def stream_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shop sales by month and city, updated as each file is ingested."""
    source = create_source_from_shop_rows(
        read_table(spark, data_dir, "shop_order_rows")
    )
    return _run_streaming_job(spark, LiveShopSales, source)
