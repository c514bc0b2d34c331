"""Ranks, percentages of total and top-k lists. End sort orders in a unique key to break ties deterministically."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from tillsight.functions.numbers import percent
from tillsight.operators.frames import prepend_labels
from tillsight.operators.selection import sorts_after, select_rows_at_ranks

Order = Sequence[Column | str]


def rank_in_summary(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return 1-based row numbers for a small summary table. For large tables see `ordering.with_global_rank`."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def percent_of_summary(amount_col: str, within: Sequence[str] = ()) -> Column:
    """Return each row's percentage of the column total. Intended for small summary tables or small groups."""
    return percent(amount_col, F.sum(amount_col).over(Window.partitionBy(*within)))


def top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows in the given order, with ``rank_no`` first. Each task emits at most `n` rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(rank_in_summary(*order_by).alias("rank_no"), "*")
    )


def top_rows_per_group(
    df: DataFrame, group_col: str, order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with ``rank_no``.

    Spark also applies the limit before the shuffle, so large groups are not shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("rank_no"), *other_cols).filter(
        col("rank_no") <= n
    )


def with_top_rank(df: DataFrame, measure: str, key_col: str, n: int) -> DataFrame:
    """Add ``top_rank``: 1 to `n` for the rows with the highest measure, and null for all other rows."""
    top_df = top_rows(df.select(key_col, measure), [desc(measure), key_col], n)
    return df.join(
        broadcast(top_df.select(key_col, col("rank_no").alias("top_rank"))),
        key_col,
        "left",
    )


def leader(label_col: str, measure: str) -> Column:
    """Return an aggregate for the label with the highest measure (argmax); ties go to the lowest label."""
    return min_by(label_col, struct(-col(measure), label_col))


def in_top_fraction(
    df: DataFrame, measure: str, key_col: str, fraction: float
) -> Column:
    """Return a predicate matching exactly the ``floor(fraction * rows)`` rows with the highest measure.

    That number grows with the table, so only the cutoff row is collected.
    """
    sort_keys_df = df.select((-col(measure)).alias("value"), col(key_col).alias("tie"))
    ranked_rows = select_rows_at_ranks(
        prepend_labels(sort_keys_df, series=measure, weight=1),
        ["value", "tie"],
        lambda size: [math.floor(Fraction(str(fraction)) * size)],
    )
    cutoff_rows = [row for rows in ranked_rows.values() for row in rows.at.values()]
    return (
        ~sorts_after(-col(measure), col(key_col), cutoff_rows[0])
        if cutoff_rows
        else lit(False)
    )


def most_frequent(df: DataFrame, column: str, n: int, weight: Column | int = 1) -> list:
    """Return the `n` most frequent non-null values, weighting rows by `weight`; ties go to the lowest value."""
    counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum(lit(weight)).alias("count"))
    )
    return [row[column] for row in counts_df.orderBy(desc("count"), column).take(n)]


def collapse_rare(
    value: Column, frequent_values: Sequence[str], other_label: str = "Other"
) -> Column:
    """Keep the frequent categories and replace all others with `other_label`."""
    return when(value.isin(list(frequent_values)), value).otherwise(other_label)
