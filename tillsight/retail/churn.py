"""Churn labels and behavioural features for model training.

`features` has target leakage: the label is a threshold on ``recency_days``, which is itself a feature, so any
model scores almost perfectly without predictive power. For forecasting, use `build_forward_labelled_features`,
which derives the label from a later period than the features.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillsight.functions.dates import elapsed_days, timestamp_literal
from tillsight.functions.numbers import safe_divide
from tillsight.operators.frames import (
    cast_decimals_to_double,
    alias_columns,
    scalar_aggregate,
)
from tillsight.operators.ranking import collapse_rare, most_frequent
from tillsight.retail.rollups import customer_rollup
from tillsight.retail.subtotals import first_non_null
from tillsight.sources.scratch import materialize

CHURN_THRESHOLD_DAYS = 90
TOP_COUNTRY_COUNT = 10

LABEL_COLUMN = "is_churned"
CLASS_NAMES = ("Not Churned", "Churned")
PROBABILITY_COLUMN = "churn_probability"
COUNTRY_FEATURE = "country_clean"
NUMERIC_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "customer_age_days",
    "total_quantity",
    "unique_products",
    "order_value_std",
    "order_value_cv",
    "avg_days_between_orders",
    "min_order_value",
    "max_order_value",
    "order_value_range",
    "avg_items_per_order",
    "product_diversity_ratio",
    "purchased_last_30_days",
    "purchased_last_60_days",
)
PROFILE_FEATURES = NUMERIC_FEATURES[:5]
COMPARED_FEATURES = (*PROFILE_FEATURES, "unique_products")


def _flag(condition: Column) -> Column:
    return condition.cast("int")


def has_churned(
    last_purchase: Column, as_of: Column, threshold_days: int = CHURN_THRESHOLD_DAYS
) -> Column:
    """Return 1 if the number of whole days since the last purchase exceeds the threshold, otherwise 0."""
    return _flag(elapsed_days(last_purchase, as_of) > threshold_days)


def _with_churn_label(
    customers: DataFrame, as_of: Column, threshold_days: int
) -> DataFrame:
    inactive_period = (col("last_purchase"), col("now"))
    measures = {
        "recency_days": elapsed_days(*inactive_period),
        LABEL_COLUMN: has_churned(*inactive_period, threshold_days),
    }
    return customers.withColumn("now", as_of).withColumns(measures)


def labels(
    lines: DataFrame,
    threshold_days: int = CHURN_THRESHOLD_DAYS,
    reference_date: date | None = None,
) -> DataFrame:
    """Label customers inactive beyond the threshold as churned, by default as of the latest invoice date."""
    as_of = (
        scalar_aggregate(lines, F.max("invoice_date"))
        if reference_date is None
        else timestamp_literal(reference_date)
    )
    return _with_churn_label(customer_rollup(lines), as_of, threshold_days).select(
        "customer_id",
        col("last_purchase").alias("last_purchase_date"),
        col("recency_days").alias("days_since_last_purchase"),
        LABEL_COLUMN,
    )


def _numeric_features() -> list[Column]:
    recency = col("recency_days")
    feature_exprs = {
        "recency_days": recency,
        "frequency": col("orders"),
        "monetary": col("revenue"),
        "avg_order_value": col("mean_line_value"),
        "customer_age_days": col("lifespan_days"),
        "total_quantity": col("items"),
        "unique_products": col("products"),
        "order_value_std": coalesce("line_value_std", lit(0.0)),
        "order_value_cv": safe_divide("line_value_std", "mean_line_value", default=0),
        "avg_days_between_orders": safe_divide(
            "lifespan_days", col("orders") - 1, default=0
        ),
        "min_order_value": col("min_line_value"),
        "max_order_value": col("max_line_value"),
        "order_value_range": col("max_line_value") - col("min_line_value"),
        "avg_items_per_order": safe_divide("items", "orders", default=0),
        "product_diversity_ratio": safe_divide("products", "orders", default=0),
        "purchased_last_30_days": _flag(recency <= 30),
        "purchased_last_60_days": _flag(recency <= 60),
    }
    return alias_columns(feature_exprs)


def build_behaviour_features(
    lines: DataFrame, threshold_days: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Build `NUMERIC_FEATURES` and the churn label per customer. The "order value" features use line values."""
    customers = _with_churn_label(
        customer_rollup(lines),
        scalar_aggregate(lines, F.max("invoice_date")),
        threshold_days,
    )
    return customers.select(
        "customer_id", "country", *_numeric_features(), LABEL_COLUMN
    )


def build_features_from_rollups(
    customers: DataFrame,
    customer_countries: DataFrame,
    threshold_days: int = CHURN_THRESHOLD_DAYS,
    reference_date: date | None = None,
) -> DataFrame:
    """Build the output of `features` from a customer rollup and materialized customer-country aggregates.

    `customer_countries` must include ``lines`` (the line count), ``first_id`` and ``last_purchase``.
    """
    top_countries = most_frequent(
        customer_countries, "country", TOP_COUNTRY_COUNT, weight=col("lines")
    )
    customers_with_country = customers.drop("country").join(
        customer_countries.groupBy("customer_id").agg(first_non_null("country")),
        "customer_id",
    )
    labelled_df = _with_churn_label(
        customers_with_country,
        scalar_aggregate(customer_countries, F.max("last_purchase")),
        threshold_days,
    )
    label = has_churned(
        col("last_purchase"),
        coalesce(timestamp_literal(reference_date), "now"),
        threshold_days,
    )
    country = collapse_rare(col("country"), top_countries).alias(COUNTRY_FEATURE)
    return cast_decimals_to_double(
        labelled_df.select(
            "customer_id", *_numeric_features(), country, label.alias(LABEL_COLUMN)
        )
    )


def features(
    lines: DataFrame,
    threshold_days: int = CHURN_THRESHOLD_DAYS,
    reference_date: date | None = None,
) -> DataFrame:
    """Build the model input: behavioural features, with countries outside the top ten by line count collapsed.

    `reference_date` affects only the label; recency is always measured as of the latest invoice date.
    """
    customer_countries = lines.groupBy("customer_id", "country").agg(
        count("*").alias("lines"),
        F.min("transaction_id").alias("first_id"),
        F.max("invoice_date").alias("last_purchase"),
    )
    return build_features_from_rollups(
        customer_rollup(lines),
        materialize(customer_countries),
        threshold_days,
        reference_date,
    )


def build_forward_labelled_features(
    lines: DataFrame, horizon_days: int = CHURN_THRESHOLD_DAYS
) -> DataFrame:
    """Build `features` as of `horizon_days` before the latest invoice; churn means no purchase after that cutoff."""
    max_date = lines.agg(F.max("invoice_date")).first()[0]
    in_feature_window = col("invoice_date") <= timestamp_literal(
        max_date and max_date - timedelta(days=horizon_days)
    )
    retained_customers = (
        lines.filter(~in_feature_window)
        .groupBy("customer_id")
        .agg(lit(0).alias(LABEL_COLUMN))
    )
    return (
        features(lines.filter(in_feature_window))
        .drop(LABEL_COLUMN)
        .join(retained_customers, "customer_id", "left")
        .fillna({LABEL_COLUMN: 1})
    )


def class_balance(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute active and churned customer counts and the churn rate as a fraction, overall or per group."""
    return customers.groupBy(*by).agg(
        count("*").alias("customers"),
        count_if(col(LABEL_COLUMN) == 0).alias("active"),
        count_if(col(LABEL_COLUMN) == 1).alias("churned"),
        avg(LABEL_COLUMN).alias("churn_rate"),
    )


def compare_class_means(
    customers: DataFrame, feature_cols: Sequence[str] = COMPARED_FEATURES
) -> DataFrame:
    """Compare the mean of each feature between churned and active customers."""
    is_churned = col(LABEL_COLUMN) == 1
    means = [
        struct(
            lit(name).alias("feature"),
            avg(when(is_churned, col(name).cast("double"))).alias("churned_mean"),
            avg(when(~is_churned, col(name).cast("double"))).alias("active_mean"),
        )
        for name in feature_cols
    ]
    class_counts = {
        "churned_customers": count_if(is_churned),
        "active_customers": count_if(~is_churned),
    }
    feature_stats = customers.agg(
        array(*means).alias("means"), *alias_columns(class_counts)
    ).select(inline("means"), *class_counts)
    difference = (col("churned_mean") - col("active_mean")).alias("difference")
    return feature_stats.select(
        "feature", "churned_mean", "active_mean", difference, *class_counts
    )
