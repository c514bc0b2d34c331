"""Ordinary least squares regression for a small number of features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
)

from tillsight.functions.conditions import all_of
from tillsight.functions.numbers import is_finite, safe_divide
from tillsight.operators.frames import create_literal_frame

Z_SCORE_95 = 1.96


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows that have a finite value in each of the given columns."""
    return df.filter(all_of(is_finite(col(name)) for name in columns))


@dataclass(frozen=True)
class LinearModel:
    """The model ``target = intercept + sum(coefficient * feature)``, with the target's standard deviation for scale."""

    target: str
    intercept: float
    coefficients: Mapping[str, float]
    target_deviation: float

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
        """Fit on the output of `filter_finite_rows` by computing its covariance matrix in a single pass.

        Centred sums stay accurate under large offsets. If features are constant or collinear, the result is
        the exact minimum-norm least-squares solution.
        """
        columns = [*features, target]
        upper_indices = np.triu_indices(len(columns))
        means, covariances = df.agg(
            array(*map(avg, columns)),
            array(*(covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))),
        ).first()
        if means[0] is None:
            return cls(target, 0.0, dict.fromkeys(features, 0.0), 0.0)

        covariance = np.empty((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        stddevs = np.sqrt(np.diag(covariance))
        scales = np.where(stddevs > 0, stddevs, 1.0)
        correlation = covariance / np.outer(scales, scales)
        slopes = np.linalg.lstsq(
            correlation[:-1, :-1], correlation[:-1, -1], rcond=1e-13
        )[0]
        slopes *= scales[-1] / scales[:-1]
        intercept = float(means[-1] - slopes @ means[:-1])
        return cls(
            target, intercept, dict(zip(features, slopes.tolist())), float(stddevs[-1])
        )

    def with_predictions(self, df: DataFrame) -> DataFrame:
        """Add ``actual``, ``predicted`` and their difference, ``residual``."""
        terms = (
            col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        actual = col(self.target)
        predicted = sum(terms, lit(self.intercept))
        return df.withColumns(
            {"actual": actual, "predicted": predicted, "residual": actual - predicted}
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its coefficient and the model's intercept."""
        rows = (
            (name, coefficient, self.intercept)
            for name, coefficient in self.coefficients.items()
        )
        return create_literal_frame(
            spark, rows, "feature string, coefficient double, intercept double"
        )


def compute_error_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean absolute, mean squared and root mean squared error, overall or per group."""
    residual = col("residual")
    return predictions.groupBy(*by).agg(
        count("*").alias("row_count"),
        avg(F.abs(residual)).alias("mae"),
        avg(residual * residual).alias("mse"),
        sqrt(avg(residual * residual)).alias("rmse"),
    )


def fit_trend_line(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Evaluate the least-squares line of y on x at evenly spaced points, with a 95% confidence band for the mean.

    Returns no rows if x is constant or fewer than three rows have finite values.
    """
    stats = filter_finite_rows(df, [x, y]).agg(
        count("*").alias("size"),
        F.min(x).alias("least"),
        F.max(x).alias("greatest"),
        avg(x).alias("mean_x"),
        avg(y).alias("mean_y"),
        regr_sxx(y, x).alias("sxx"),
        regr_sxy(y, x).alias("sxy"),
        regr_syy(y, x).alias("syy"),
    )
    n, min_x, max_x, mean_x, mean_y, sxx, sxy, syy = map(col, stats.columns)
    grid = stats.filter((n > 2) & (min_x < max_x)).withColumn(
        "point_no", explode(sequence(lit(0), lit(points - 1)))
    )
    x_value = min_x + (max_x - min_x) * col("point_no") / (points - 1)
    slope = safe_divide(sxy, sxx)
    fitted = mean_y + slope * (x_value - mean_x)
    residual_variance = safe_divide(greatest(syy - slope * sxy, lit(0.0)), n - 2)
    margin = Z_SCORE_95 * sqrt(
        residual_variance * (1 / n + safe_divide((x_value - mean_x) ** 2, sxx))
    )
    return grid.select(
        "point_no",
        x_value.alias("x_value"),
        fitted.alias("fitted"),
        (fitted - margin).alias("band_low"),
        (fitted + margin).alias("band_high"),
        slope.alias("slope"),
        (mean_y - slope * mean_x).alias("intercept"),
        safe_divide(slope * sxy, syy).alias("r_squared"),
    )
