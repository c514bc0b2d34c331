"""Recency, frequency and monetary value (RFM) scoring and customer segmentation.

Each step adds columns to the output of `rollups.purchase_history`. Quantile boundaries are computed once up
front, so scoring itself is a column expression that needs no ranking or join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    struct,
    when,
)

from tillsight.functions.conditions import all_of, count_true
from tillsight.functions.dates import elapsed_days, timestamp_literal
from tillsight.functions.numbers import mean
from tillsight.operators.frames import unpivot_series
from tillsight.operators.quantiles import SKETCH_ACCURACY
from tillsight.operators.ranking import percent_of_summary, rank_in_summary
from tillsight.operators.selection import sorts_after, select_rows_at_ranks

MEASURES = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")
QUINTILES = 5

ScoreRanges = tuple[tuple[int, int], tuple[int, int], tuple[int, int]]

# Inclusive R, F and M score ranges for each segment; the first match wins. In this order, "At Risk" and
# "Cannot Lose Them" are unreachable because the two preceding segments cover their ranges.
SEGMENTS: Mapping[str, ScoreRanges] = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "Loyal Customers": ((3, 5), (4, 5), (1, 5)),
    "Potential Loyalists": ((4, 5), (2, 3), (1, 5)),
    "Recent Customers": ((4, 5), (1, 2), (1, 5)),
    "Promising": ((3, 5), (2, 5), (2, 5)),
    "Need Attention": ((2, 3), (1, 5), (1, 5)),
    "About to Sleep": ((1, 2), (2, 5), (1, 5)),
    "At Risk": ((1, 2), (4, 5), (4, 5)),
    "Cannot Lose Them": ((1, 1), (4, 5), (4, 5)),
    "Hibernating": ((1, 2), (1, 2), (1, 2)),
}
FALLBACK_SEGMENT = "Lost"

# Number of percentile steps used to split customers tied on an approximate boundary value.
_TIE_STEPS = 500

# Maps each measure to its boundaries: rows or struct columns with a ``value`` and a ``tie`` (tiebreaker) field.
ScoreBoundaries = Mapping[str, Sequence[Row | Column]]


def with_metrics(history: DataFrame, reference_date: date | None = None) -> DataFrame:
    """Add the RFM measures. Recency is as of `reference_date`, by default a day after the latest purchase overall."""
    last_purchase = col("last_purchase")
    if reference_date is None:
        recency = elapsed_days(last_purchase, col("observed_until")) + 1
    else:
        recency = elapsed_days(last_purchase, timestamp_literal(reference_date))
    return history.withColumns(
        {"recency": recency, "frequency": col("orders"), "monetary": col("revenue")}
    )


def exact_borders(
    metrics: DataFrame, quantiles: int = QUINTILES, by: Sequence[str] = ()
) -> ScoreBoundaries:
    """Return each measure's boundaries: the last customer, by value then ID, in every quantile except the top.

    If low-cardinality `by` columns are given, each group gets its own boundaries, keyed by ``group:measure``.
    """

    def get_boundary_ranks(row_count: int) -> list[int]:
        return [step * (row_count - 1) // quantiles + 1 for step in range(1, quantiles)]

    keyed = metrics.withColumns({"tie": col("customer_id"), "weight": lit(1)})
    unpivoted = unpivot_series(
        keyed, {name: col(name) for name in MEASURES}, keep=["tie", "weight", *by]
    )
    rows_by_series = select_rows_at_ranks(
        unpivoted.withColumn("series", concat_ws(":", *by, "series")),
        ["value", "tie"],
        get_boundary_ranks,
    )
    return {
        name: [rows.at[rank] for rank in get_boundary_ranks(rows.size)]
        for name, rows in rows_by_series.items()
    }


def estimated_borders(
    metrics: DataFrame, quantiles: int = QUINTILES
) -> ScoreBoundaries:
    """Approximate `exact_borders` with a rank error of about 0.1%, using three passes and no shuffle.

    The first pass estimates the boundary values. Many customers can tie on a value (e.g. those with one order),
    so the remaining passes sketch the tied customer IDs to find the tiebreaker. Percentile sketches use doubles,
    so the IDs are split into two 32-bit halves to preserve precision.
    """
    cut_points = [
        (name, step / quantiles) for name in MEASURES for step in range(1, quantiles)
    ]
    fractions = [fraction for _, fraction in cut_points[: quantiles - 1]]
    sketches = (
        percentile_approx(name, fractions, SKETCH_ACCURACY) for name in MEASURES
    )
    row_count, *percentiles = metrics.agg(count("*"), *sketches).first()
    if not row_count:
        return {}

    id_halves = [
        shiftright(col("customer_id").cast("bigint"), 32),
        pmod("customer_id", lit(2**32)),
    ]
    tie_fractions = lit(np.linspace(0, 1, _TIE_STEPS + 1))

    def build_tie_stats(measure: str, prefix: list) -> Column:
        """Among rows matching the earlier keys, count those below and tied on the last; sketch the ties' next key."""
        *leading_keys, (key, value) = zip([col(measure), *id_halves], prefix)
        matches_leading = all_of(
            column == expected for column, expected in leading_keys
        )
        next_keys = percentile_approx(
            when(matches_leading & (key == value), id_halves[len(leading_keys)]),
            tie_fractions,
            SKETCH_ACCURACY,
        )
        return struct(
            count_if(matches_leading & (key < value)),
            count_if(matches_leading & (key == value)),
            next_keys,
        )

    sort_keys = [[value] for values in percentiles for value in values]
    ranks = [fraction * row_count for _, fraction in cut_points]
    for _ in id_halves:
        tie_stats = metrics.agg(
            *(
                build_tie_stats(name, prefix)
                for (name, _), prefix in zip(cut_points, sort_keys)
            )
        ).first()
        for index, (num_below, num_tied, next_keys) in enumerate(tie_stats):
            ranks[index] = min(num_tied, max(0, ranks[index] - num_below))
            sort_keys[index].append(
                next_keys[round(ranks[index] / num_tied * _TIE_STEPS)]
                if num_tied
                else 0
            )
    boundaries = {name: [] for name in MEASURES}
    for (name, _), (value, high_bits, low_bits) in zip(cut_points, sort_keys):
        boundaries[name].append(Row(value=value, tie=(high_bits << 32) + low_bits))
    return boundaries


def with_scores(
    metrics: DataFrame, quantiles: int = QUINTILES, exact: bool = True
) -> DataFrame:
    """Add R, F and M scores from 1 to `quantiles`, their concatenation ``rfm_score`` and their sum ``total_score``.

    Recency ties get the same score. Frequency and monetary ties are broken by ID to keep quantiles equal in size.
    """
    return with_scores_from_boundaries(
        metrics,
        (exact_borders if exact else estimated_borders)(metrics, quantiles),
        quantiles,
    )


def with_scores_from_boundaries(
    metrics: DataFrame, boundaries: ScoreBoundaries, quantiles: int = QUINTILES
) -> DataFrame:
    """Add the same columns as `with_scores`, using precomputed boundaries."""

    def score_by_rank(measure: str) -> Column:
        return 1 + count_true(
            sorts_after(col(measure), col("customer_id"), boundary)
            for boundary in boundaries.get(measure, ())
        )

    recency_bucket = count_true(
        col("recency") > boundary.value for boundary in boundaries.get("recency", ())
    )
    scored = metrics.withColumns(
        {
            "r_score": quantiles - recency_bucket,
            "f_score": score_by_rank("frequency"),
            "m_score": score_by_rank("monetary"),
        }
    )
    rfm_score = concat(*(col(score).cast("string") for score in SCORES))
    return scored.withColumns(
        {"rfm_score": rfm_score, "total_score": sum(map(col, SCORES))}
    )


def _match_segment(scores: Sequence[int], segments: Mapping[str, ScoreRanges]) -> str:
    for name, ranges in segments.items():
        if all(low <= score <= high for score, (low, high) in zip(scores, ranges)):
            return name
    return FALLBACK_SEGMENT


def with_segment(
    scored: DataFrame, segments: Mapping[str, ScoreRanges] = SEGMENTS
) -> DataFrame:
    """Add ``segment``, the first segment whose ranges contain all three scores. Scores above 5 are treated as 5.

    All 125 combinations are precomputed, so each row needs one array lookup instead of a chain of conditions.
    """
    segment_lookup = [
        _match_segment(scores, segments)
        for scores in product(range(1, QUINTILES + 1), repeat=3)
    ]
    r, f, m = (
        when(score > QUINTILES, QUINTILES).otherwise(score) - 1
        for score in map(col, SCORES)
    )
    return scored.withColumn(
        "segment",
        get(lit(np.array(segment_lookup)), (r * QUINTILES + f) * QUINTILES + m),
    )


def segment_customers(
    history: DataFrame, reference_date: date | None = None, quantiles: int = QUINTILES
) -> DataFrame:
    """Add RFM measures, exact quantile scores and segments to a purchase history."""
    return with_segment(with_scores(with_metrics(history, reference_date), quantiles))


def segment_summary(customers: DataFrame) -> DataFrame:
    """Return the customer count, average RFM measures and revenue of each segment, ranked by revenue."""
    segments = customers.groupBy("segment").agg(
        count("*").alias("num_customers"),
        *(mean(measure).alias(f"avg_{measure}") for measure in MEASURES),
        F.sum("monetary").alias("total_revenue"),
    )
    return segments.withColumns(
        {
            "customer_pct": percent_of_summary("num_customers"),
            "revenue_pct": percent_of_summary("total_revenue"),
            "rank_no": rank_in_summary(desc("total_revenue"), "segment"),
        }
    )


def score_grid(scored: DataFrame) -> DataFrame:
    """Return the customer count and average spend for each observed pair of recency and frequency scores."""
    return scored.groupBy("r_score", "f_score").agg(
        count("*").alias("num_customers"), mean("monetary").alias("avg_monetary")
    )


def pivot_score_grid(
    grid: DataFrame, value_column: str, quantiles: int = QUINTILES
) -> DataFrame:
    """Pivot one `score_grid` metric into a heat map with a column per frequency score. Empty cells are null."""
    return (
        grid.groupBy("r_score")
        .pivot("f_score", list(range(1, quantiles + 1)))
        .max(value_column)
        .orderBy("r_score")
    )
