"""Distributed selection of the rows at a few exact ranks of a large table, without a global sort.

The first pass builds a fine-grained histogram to locate the bucket containing each target rank. The second pass
filters to those buckets, so most rows are never shuffled. If skew leaves a bucket too large for one task, as when
a third of all customers have a single order, the buckets are range-partitioned and the search is narrowed again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, log1p, rint, signum

from tillsight.operators.frames import create_literal_frame
from tillsight.operators.ordering import (
    KEY_RANGE_COLUMN,
    partition_by_key_range,
    up_to_current_row,
)

ROWS_PER_TASK = 200_000

# Log-scale buckets grow by about 1.6% each, so fewer than 100,000 of them cover every double.
_BUCKETS_PER_LOG_UNIT = 64


class RankedRows(NamedTuple):
    """The size of a series and its rows at the requested ranks."""

    size: int
    at: Mapping[int, Row]


class _SearchRange(NamedTuple):
    """A contiguous range of a series: its rank offset, the target ranks it contains, and its row count."""

    before: int
    ranks: list[int]
    row_count: int = 0


def _band(value: Column) -> Column:
    number = value.cast("double")
    return signum(number) * rint(log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT)


def _collect_subtotals(rows: DataFrame, range_cols: Sequence[str]) -> list[Row]:
    return sorted(
        rows.groupBy(*range_cols)
        .agg(F.sum("weight").alias("weight"), count("*"))
        .collect()
    )


def _narrow_searches(
    searches: Mapping[tuple, _SearchRange], subtotals: Iterable[Row]
) -> dict[tuple, _SearchRange]:
    """Narrow each search to the subranges containing its ranks. A subrange's key is prefixed by its parent's."""
    cumulative_weights, narrowed = Counter(), {}
    for *key, weight, row_count in subtotals:
        parent_key = tuple(key[:-1])
        offset = searches[parent_key].before + cumulative_weights[parent_key]
        cumulative_weights[parent_key] += weight
        if ranks := [
            rank
            for rank in searches[parent_key].ranks
            if offset < rank <= offset + weight
        ]:
            narrowed[tuple(key)] = _SearchRange(offset, ranks, row_count)
    return narrowed


def _filter_to_search_ranges(
    rows: DataFrame, range_cols: list[str], searches: Mapping[tuple, _SearchRange]
) -> DataFrame:
    schema = (
        f"{rows.select(*range_cols).schema.toDDL()}, before bigint, ranks array<bigint>"
    )
    search_rows = (
        (*key, search.before, search.ranks) for key, search in searches.items()
    )
    return rows.join(
        broadcast(create_literal_frame(rows.sparkSession, search_rows, schema)),
        range_cols,
    )


def select_rows_at_ranks(
    weighted_df: DataFrame,
    order_by: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[str, RankedRows]:
    """Return the rows at the target ranks of each series. `weighted_df` is scanned twice, so it should be cheap.

    It needs a low-cardinality ``series`` column, the sort columns, of which the first must be numeric, and
    ``weight``, the number of ranks a row occupies. `get_ranks` maps the size of a series to its 1-based target
    ranks. Rows with a null first sort column, empty series and out-of-range ranks are omitted.
    """
    bucketed_df = weighted_df.withColumn("band", _band(col(order_by[0]))).dropna(
        subset="band"
    )
    range_cols = ["series", "band"]
    buckets = _collect_subtotals(bucketed_df, range_cols)
    sizes = Counter()
    for bucket in buckets:
        sizes[bucket.series] += bucket.weight
    searches = _narrow_searches(
        {
            (series,): _SearchRange(0, sorted(set(get_ranks(size))))
            for series, size in sizes.items()
        },
        buckets,
    )
    candidates_df = _filter_to_search_ranges(bucketed_df, range_cols, searches)

    if any(search.row_count > ROWS_PER_TASK for search in searches.values()):
        distinct_df = candidates_df.groupBy(*range_cols, *order_by).agg(
            F.sum("weight").alias("weight")
        )
        partitioned_df = partition_by_key_range(distinct_df, ["series", *order_by])
        range_cols = [*range_cols, KEY_RANGE_COLUMN]
        candidates_df = _filter_to_search_ranges(
            partitioned_df,
            range_cols,
            _narrow_searches(searches, _collect_subtotals(partitioned_df, range_cols)),
        )

    window = up_to_current_row(Window.partitionBy(*range_cols).orderBy(*order_by))
    matched_rows = (
        candidates_df.withColumn(
            "last_rank", col("before") + F.sum("weight").over(window)
        )
        .withColumn("rank", explode("ranks"))
        .filter("last_rank - weight < rank AND rank <= last_rank")
        .select("series", "rank", *order_by)
        .collect()
    )
    return {
        series: RankedRows(
            size, {row.rank: row for row in matched_rows if row.series == series}
        )
        for series, size in sizes.items()
    }


def sorts_after(value: Column, tie: Column, boundary: Row) -> Column:
    """Return a predicate for rows that sort after `boundary`, a row with ``value`` and tiebreaker ``tie`` fields."""
    return (value > boundary.value) | ((value == boundary.value) & (tie > boundary.tie))
