"""Exact global ranks and running totals, without shuffling the table into a single partition.

Rows are range-partitioned by the sort key. Each partition is processed independently and then offset by the
subtotals of the preceding partitions. Only those subtotals, about one row per partition, are broadcast.
Rows with equal keys land in the same partition, so the sort columns should end in a unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillsight.operators.joins import Lookup
from tillsight.sources.scratch import materialize

KEY_RANGE_COLUMN = "_key_range"


def partition_by_key_range(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add a partition ID. Bounds are sampled, so materialize to keep them stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            KEY_RANGE_COLUMN, spark_partition_id()
        )
    )


def up_to_current_row(window: WindowSpec) -> WindowSpec:
    """Apply a cumulative window frame, from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _sum_of_preceding_ranges(subtotal_col: str) -> Column:
    return F.sum(subtotal_col).over(
        up_to_current_row(Window.orderBy(KEY_RANGE_COLUMN))
    ) - col(subtotal_col)


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``rank_no`` (1-based rank in the given order) and ``rank_count`` (total rows), with one full shuffle."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                KEY_RANGE_COLUMN: spark_partition_id(),
                "rank_no": monotonically_increasing_id(),
            }
        )
    )
    sizes_df = partitioned_df.groupBy(KEY_RANGE_COLUMN).agg(
        count("*").alias("size"), F.min("rank_no").alias("first")
    )
    offsets_df = sizes_df.select(
        KEY_RANGE_COLUMN,
        (_sum_of_preceding_ranges("size") + 1 - col("first")).alias("_shift"),
        F.sum("size").over(Window.partitionBy()).alias("rank_count"),
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), KEY_RANGE_COLUMN)
    return joined_df.withColumn("rank_no", col("rank_no") + col("_shift")).drop(
        KEY_RANGE_COLUMN, "_shift"
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amount_cols: Sequence[str]
) -> DataFrame:
    """For each non-null amount column x, add ``running_x`` (inclusive cumulative sum) and ``total_x``."""
    partitioned_df = partition_by_key_range(df, order_by)
    subtotals_df = partitioned_df.groupBy(KEY_RANGE_COLUMN).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    offsets_df = subtotals_df.select(
        KEY_RANGE_COLUMN,
        *(
            _sum_of_preceding_ranges(name).alias(f"running_{name}")
            for name in amount_cols
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"total_{name}")
            for name in amount_cols
        ),
    )
    window = up_to_current_row(Window.partitionBy(KEY_RANGE_COLUMN).orderBy(*order_by))
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(window)
        for name in amount_cols
    }
    return (
        partitioned_df.join(broadcast(offsets_df), KEY_RANGE_COLUMN)
        .withColumns(running_cols)
        .drop(KEY_RANGE_COLUMN)
    )


def with_row_sequence(df: DataFrame, parts: Sequence[str], position: str) -> DataFrame:
    """Add a 1-based ``row_seq``, ordered by `parts` and then `position`, which must be consecutive in each part.

    Only the parts, such as files or sheets, are sorted; each row gets its part's offset from a lookup.
    """
    sizes_df = df.groupBy(*parts).agg(
        count("*").alias("size"), F.max(position).alias("last")
    )
    offsets_df = with_running_totals(sizes_df, parts, ["size"]).select(
        *parts, (col("running_size") - col("last")).alias("row_seq")
    )
    return (
        Lookup.of(offsets_df, *parts)
        .add_to(df)
        .withColumn("row_seq", col("row_seq") + col(position))
    )
