"""Data profiling: missing values, descriptive statistics, frequencies and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    sqrt,
    struct,
)

from tillsight.functions.conditions import any_of
from tillsight.functions.numbers import correlation, is_finite, percent, safe_divide
from tillsight.operators.frames import create_literal_frame
from tillsight.operators.quantiles import (
    series_quantiles,
    sum_weights_by_value,
    to_weighted_series,
)
from tillsight.operators.ranking import leader

DESCRIBED_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _is_missing(name: str, data_type: str) -> Column:
    is_null = col(name).isNull()
    return is_null | isnan(name) if data_type in ("float", "double") else is_null


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a null or NaN in any column, i.e. those that ``dropna`` would drop."""
    return df.filter(
        any_of(_is_missing(name, data_type) for name, data_type in df.dtypes)
    )


def first_rows(df: DataFrame, sequence_col: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows by `sequence_col`, as a preview that does not depend on partitioning."""
    return df.orderBy(sequence_col).limit(n)


def missing_values(df: DataFrame) -> DataFrame:
    """Return each column's type and its count and percentage of nulls or NaNs. Blank strings are not missing."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(_is_missing(name, data_type)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    profile_df = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return profile_df.withColumn("null_pct", percent("null_count", "row_count"))


def to_finite_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns' finite values with `to_weighted_series`. Results from several tables can be unioned."""
    double_cols = {name: col(name).cast("double") for name in columns}
    return to_weighted_series(df, double_cols).filter(is_finite(col("value")))


def describe_series(weighted_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact percentiles of each series.

    Expects `to_finite_series` output. It is scanned three times with little shuffling, so materialize it if costly.
    """
    labels = list(DESCRIBED_QUANTILES)
    quantiles = series_quantiles(weighted_df, list(DESCRIBED_QUANTILES.values()))
    quantiles_df = create_literal_frame(
        weighted_df.sparkSession,
        (
            (
                name,
                *(
                    map(float, quantiles[name])
                    if name in quantiles
                    else [None] * len(labels)
                ),
            )
            for name in measures
        ),
        ", ".join(["series string", *(f"{label} double" for label in labels)]),
    )

    # Center on the median, so that a large common offset does not cause catastrophic cancellation in the variance.
    weight = col("weight")
    deviation = col("value") - col("p50")
    n = F.sum(weight)
    sum_dev = F.sum(weight * deviation)
    sum_sq_dev = F.sum(weight * deviation * deviation)
    moments_df = (
        weighted_df.join(broadcast(quantiles_df), "series")
        .groupBy("series")
        .agg(
            n.alias("value_count"),
            (F.max("p50") + sum_dev / n).alias("mean"),
            sqrt(safe_divide(sum_sq_dev - sum_dev * sum_dev / n, n - 1)).alias(
                "std_dev"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    stats_df = quantiles_df.join(broadcast(moments_df), "series", "left").fillna(
        {"value_count": 0}
    )
    return stats_df.select(
        col("series").alias("measure"),
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        *labels,
        "max_value",
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the `describe_series` statistics for the given columns of one table."""
    return describe_series(to_finite_series(df, columns), columns)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column. Values are cast to strings."""
    string_cols = {name: col(name).cast("string") for name in columns}
    return sum_weights_by_value(to_weighted_series(df, string_cols)).toDF(
        "column_name", "value", "row_count"
    )


def describe_categorical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, exact distinct count and most frequent value."""
    stats_df = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("value_count"),
            count("*").alias("distinct_count"),
            leader("value", "row_count").alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    column_names_df = create_literal_frame(
        df.sparkSession, ([name] for name in columns), "column_name string"
    )
    return column_names_df.join(broadcast(stats_df), "column_name", "left").fillna(0)


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of measures in one pass; null if either is constant."""
    correlations = {}
    for col_a, col_b in combinations_with_replacement(measures, 2):
        pair_corr = correlation(col(col_a), col(col_b))
        correlations[col_a, col_b] = correlations[col_b, col_a] = pair_corr
    cells = [
        struct(
            lit(col_a).alias("measure_a"),
            lit(col_b).alias("measure_b"),
            value.alias("correlation"),
        )
        for (col_a, col_b), value in correlations.items()
    ]
    return df.agg(array(*cells).alias("cells")).select(inline("cells"))
