"""Exact and approximate quantiles of one or more measures.

Spark's built-in ``percentile`` collects every distinct value in one task. This module instead finds the values
on either side of each quantile with a distributed `selection`, which scans the DataFrame twice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, lit, percentile_approx, posexplode

from tillsight.operators.frames import unpivot_series
from tillsight.operators.selection import RankedRows, select_rows_at_ranks

Number = int | float | Decimal

# The sketch's rank error is at most the row count divided by this.
SKETCH_ACCURACY = 5_000


@dataclass(frozen=True)
class Quantile:
    """A quantile interpolated by `share` between two adjacent values, which are equal if it falls on a data point.

    No value lies strictly between `lower` and `upper`. So ``x > quantile`` is equivalent to ``x > lower``, and
    ``x >= quantile`` to ``x >= upper``, which lets threshold comparisons avoid interpolation rounding errors.
    """

    lower: Number
    upper: Number
    share: Fraction

    @property
    def exact(self) -> Fraction:
        return Fraction(self.lower) + self.share * (
            Fraction(self.upper) - Fraction(self.lower)
        )

    def __float__(self) -> float:
        return float(self.exact)


def to_weighted_series(
    df: DataFrame, series: Mapping[str, Column], weight: Column | None = None
) -> DataFrame:
    """Unpivot to rows of ``series``, ``value`` and ``weight`` (a frequency weight), skipping null values."""
    return unpivot_series(
        df.withColumn("weight", lit(1) if weight is None else weight),
        series,
        keep=["weight"],
    )


def sum_weights_by_value(weighted_df: DataFrame) -> DataFrame:
    """Aggregate `to_weighted_series` output to one row per series and value; far smaller when values repeat."""
    return weighted_df.groupBy("series", "value").agg(F.sum("weight").alias("weight"))


def series_quantiles(
    weighted_df: DataFrame, probabilities: Sequence[float]
) -> dict[str, list[Quantile]]:
    """Compute exact, linearly interpolated quantiles for each non-empty series from `to_weighted_series`."""

    def get_positions(size: int) -> list[Fraction]:
        return [
            Fraction(str(probability)) * (size - 1) + 1 for probability in probabilities
        ]

    def get_adjacent_ranks(size: int) -> list[int]:
        return [
            round_fn(position)
            for position in get_positions(size)
            for round_fn in (math.floor, math.ceil)
        ]

    def build_quantile(rows: RankedRows, position: Fraction) -> Quantile:
        return Quantile(
            rows.at[math.floor(position)].value,
            rows.at[math.ceil(position)].value,
            position % 1,
        )

    ranked_rows = select_rows_at_ranks(weighted_df, ["value"], get_adjacent_ranks)
    return {
        name: [build_quantile(rows, pos) for pos in get_positions(rows.size)]
        for name, rows in ranked_rows.items()
    }


def exact_quantiles(
    df: DataFrame,
    value: Column,
    probabilities: Sequence[float],
    weight: Column | None = None,
) -> list[Quantile]:
    """Return the exact quantiles of one expression, or an empty list if it has no values."""
    return series_quantiles(
        to_weighted_series(df, {"only": value}, weight), probabilities
    ).get("only", [])


def exact_median(df: DataFrame, value: Column, weight: Column | None = None) -> Column:
    """Return the exact median of an expression as a literal column; null if it has no values."""
    quantiles = exact_quantiles(df, value, [0.5], weight)
    return lit(float(quantiles[0]) if quantiles else None).cast("double")


def estimated_percentiles(
    df: DataFrame, value: Column, percents: Sequence[int]
) -> DataFrame:
    """Return rows of ``percent``, ``value_count`` and ``estimate``, using one pass and a bounded-size sketch."""
    probabilities = [percent / 100 for percent in percents]
    estimates_df = df.agg(
        count(value).alias("value_count"),
        percentile_approx(value.cast("double"), probabilities, SKETCH_ACCURACY).alias(
            "estimates"
        ),
    )
    exploded_df = estimates_df.select(
        "*", posexplode(lit(list(percents))).alias("place", "percent")
    )
    return exploded_df.select(
        "percent", "value_count", get("estimates", "place").alias("estimate")
    )
