"""Normality diagnostics for model residuals. Both functions accept any DataFrame with a ``residual`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    when,
)

from tillsight.functions.distributions import normal_density, normal_quantile
from tillsight.operators.frames import create_literal_frame
from tillsight.operators.ordering import with_global_rank

MIN_RESIDUALS = 6

# Truncate each kernel this many bandwidths from its centre, where it is below 1e-21 of its peak.
KERNEL_CUTOFF = 10


def residual_density(
    residuals: DataFrame, points: int = 200, noise_floor: float = 0.0
) -> DataFrame:
    """Compute a Gaussian kernel density estimate over the range of the residuals, using Scott's bandwidth.

    Returns no rows if there are too few residuals or the fit is perfect (standard deviation at most `noise_floor`).
    """
    residual = col("residual")
    n, min_residual, max_residual, stddev = residuals.agg(
        count(residual), F.min(residual), F.max(residual), stddev_samp(residual)
    ).first()
    spark = residuals.sparkSession
    if n < MIN_RESIDUALS or stddev <= noise_floor:
        return create_literal_frame(
            spark, [], "point_no int, x_value double, density double, bandwidth double"
        )

    bandwidth = stddev * n**-0.2
    step = (max_residual - min_residual) / (points - 1)
    x_value = min_residual + col("point_no") * step
    grid_position = (residual - min_residual) / step
    radius = KERNEL_CUTOFF * bandwidth / step
    points_in_radius = sequence(
        greatest(floor(grid_position - radius), lit(0)),
        least(ceil(grid_position + radius), lit(points - 1)),
    )
    kernel_sums = (
        residuals.select(residual, explode(points_in_radius).alias("point_no"))
        .groupBy("point_no")
        .agg(F.sum(normal_density((x_value - residual) / bandwidth)).alias("mass"))
    )
    grid = spark.range(points, numPartitions=1).toDF("point_no")
    return grid.join(broadcast(kernel_sums), "point_no", "left").select(
        col("point_no").cast("int"),
        x_value.alias("x_value"),
        (coalesce("mass", lit(0.0)) / (n * bandwidth)).alias("density"),
        lit(bandwidth).alias("bandwidth"),
    )


def normal_probability_plot(residuals: DataFrame, key: str) -> DataFrame:
    """Return the ranked residuals with their theoretical normal quantiles and a least-squares line.

    Uses the plotting positions of Filliben (1975). The unique `key` distributes tied residuals across tasks.
    """
    ranked = with_global_rank(residuals.select("residual", key), ["residual", key])
    rank, n = col("rank_no"), col("rank_count")
    max_position = F.pow(lit(0.5), 1 / n)
    position = (
        when(rank == n, max_position)
        .when(rank == 1, 1 - max_position)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    points = (
        ranked.filter(n >= MIN_RESIDUALS)
        .withColumn("position", position)
        .select(
            "rank_no",
            "residual",
            normal_quantile(col("position")).alias("normal_quantile"),
        )
    )
    regression_cols = ("residual", "normal_quantile")
    slope, intercept = points.agg(
        regr_slope(*regression_cols), regr_intercept(*regression_cols)
    ).first()
    return points.withColumn("fitted", col("normal_quantile") * slope + intercept)
