"""Missing values, descriptive statistics, histograms and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.numbers import log_scale
from tillsight.operators import profiling
from tillsight.operators.frames import (
    cast_decimals_to_double,
    prepend_labels,
    union_by_name,
)
from tillsight.operators.quantiles import estimated_percentiles, sum_weights_by_value
from tillsight.retail import churn, customers, lifetime_value, rfm
from tillsight.retail.rollups import (
    customer_rollup,
    line_value_counts,
    purchase_history,
)
from tillsight.session import run_concurrently
from tillsight.sources.inputs import (
    RAW_EXPORT,
    TRANSACTIONS,
    read_table,
    read_transactions,
)
from tillsight.sources.scratch import materialize

PROFILED_TABLES = (TRANSACTIONS, RAW_EXPORT, "shop_order_rows", "member_spend")
LINE_MEASURES = ("quantity", "unit_price", "total_price")
PROJECTION_MEASURES = (
    "repeat_orders",
    "lifespan_days",
    "t_days",
    "monetary_value",
    "predicted_clv",
)
ESTIMATED_PERCENTS = (25, 50, 75, 90, 95)
HISTOGRAM_BINS = 50


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each column in the input tables."""
    return union_by_name(
        prepend_labels(
            profiling.missing_values(read_table(spark, data_dir, table)),
            table_name=table,
        )
        for table in PROFILED_TABLES
    )


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw export rows with missing values so they can be corrected at the source."""
    return cast_decimals_to_double(
        profiling.find_incomplete_rows(read_table(spark, data_dir, RAW_EXPORT))
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for three line-level and four customer-level measures."""
    lines = read_transactions(spark, data_dir)
    line_counts, summary = run_concurrently(
        spark,
        lambda: materialize(
            sum_weights_by_value(profiling.to_finite_series(lines, LINE_MEASURES))
        ),
        lambda: materialize(
            customers.summary(lines).select(*customers.SUMMARY_MEASURES)
        ),
    )
    series = union_by_name(
        [line_counts, profiling.to_finite_series(summary, summary.columns)]
    )
    return profiling.describe_series(series, [*LINE_MEASURES, *summary.columns])


def describe_churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for the numeric churn features, to check ranges before training."""
    features = churn.build_behaviour_features(
        read_transactions(spark, data_dir)
    ).select(*churn.NUMERIC_FEATURES)
    return profiling.describe_numeric_columns(
        materialize(features), churn.NUMERIC_FEATURES
    )


def describe_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for repeat buyers' predicted CLV and its inputs."""
    buyers = lifetime_value.projected(
        purchase_history(read_transactions(spark, data_dir))
    )
    return profiling.describe_numeric_columns(buyers, PROJECTION_MEASURES)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of the product and country columns."""
    return profiling.describe_categorical_columns(
        read_transactions(spark, data_dir), ["stock_code", "country"]
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line value and customer revenue percentiles, for outlier bounds and tiers on very large tables."""
    lines = read_transactions(spark, data_dir)
    series = {
        "line_value": (lines, "total_price"),
        "customer_revenue": (customer_rollup(lines), "revenue"),
    }
    return union_by_name(
        prepend_labels(
            estimated_percentiles(df, col(column), ESTIMATED_PERCENTS), series=name
        )
        for name, (df, column) in series.items()
    )


def customer_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of customer order count, revenue, average order value and lifespan."""
    summary = customers.summary(read_transactions(spark, data_dir))
    return profiling.correlation_matrix(summary, customers.SUMMARY_MEASURES)
