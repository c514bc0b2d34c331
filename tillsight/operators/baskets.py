"""Build ordered item lists and count ordered item pairs for baskets of any length."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillsight.operators.joins import Lookup
from tillsight.sources.scratch import materialize

# A basket chunk covers 2 ** CHUNK_BITS positions. A task processes at most one chunk of a basket at a time.
CHUNK_BITS = 17


def build_basket_chunks(
    lines: DataFrame,
    basket_col: str,
    item_col: str,
    position_col: str,
    stretch_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Collect each basket's ``items`` in position order, with one row of bounded size per chunk (``stretch``)."""
    chunk_id = shiftright(position_col, stretch_bits).alias("stretch")
    sorted_lines = sort_array(collect_list(struct(position_col, item_col)))
    return lines.groupBy(basket_col, chunk_id).agg(
        sorted_lines[item_col].alias("items")
    )


def merge_basket_chunks(chunks: DataFrame, basket_col: str) -> DataFrame:
    """Merge the output of `build_basket_chunks` into one row per basket. Each whole basket must fit in memory."""
    sorted_chunks = sort_array(collect_list(struct("stretch", "items")))
    return chunks.groupBy(basket_col).agg(
        flatten(sorted_chunks["items"]).alias("items")
    )


def drop_single_line_baskets(lines: DataFrame, basket_col: str) -> DataFrame:
    """Keep and materialize the lines of multi-line baskets. In most shops these are a minority of lines."""
    lines = materialize(lines)
    multi_line_baskets = Lookup.of(
        lines.groupBy(basket_col).count().filter("count > 1").select(basket_col),
        basket_col,
    )
    return materialize(
        multi_line_baskets.mark(lines, "_is_shared")
        .filter("_is_shared")
        .select(*lines.columns)
    )


def count_ordered_pairs(
    lines: DataFrame,
    basket_col: str,
    item_col: str,
    position_col: str,
    stretch_bits: int = CHUNK_BITS,
) -> DataFrame:
    """Count how often a line of ``first_item`` precedes a line of ``second_item`` in the same basket.

    Uses a running count of each preceding item instead of enumerating line pairs, so the cost is lines times
    distinct items per chunk, which suits a small catalogue. To avoid processing a long basket in a single task,
    counting is hierarchical: level 0 counts within chunks of positions, level 1 treats each chunk as one position
    and counts between chunks, and so on. Each pair of lines is counted at exactly one level.
    """
    lines = drop_single_line_baskets(
        lines.select(basket_col, item_col, position_col).toDF(
            "basket", "second_item", "position"
        ),
        "basket",
    )
    min_position, max_position = (
        bound or 0 for bound in lines.agg(F.min("position"), F.max("position")).first()
    )
    level_count = max(
        1, math.ceil((max_position - min_position).bit_length() / stretch_bits)
    )
    positions = [
        shiftright(col("position") - min_position, level * stretch_bits)
        for level in range(level_count)
    ]

    line_counts = (
        lines.select(
            "basket",
            "second_item",
            posexplode(array(*positions)).alias("level", "place"),
        )
        .groupBy("basket", "level", "place", "second_item")
        .agg(count("*").alias("lines"))
        .withColumn("stretch", shiftright("place", stretch_bits))
    )
    chunk_window = Window.partitionBy("basket", "level", "stretch")
    candidate_pairs = (
        line_counts.withColumn("nearby", collect_set("second_item").over(chunk_window))
        .withColumn(
            "has_pairs",
            F.min("place").over(chunk_window) < F.max("place").over(chunk_window),
        )
        .filter("has_pairs")
        .withColumn("first_item", explode("nearby"))
    )
    preceding_window = (
        Window.partitionBy("basket", "level", "stretch", "first_item")
        .orderBy("place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = F.sum(
        when(col("second_item") == col("first_item"), col("lines"))
    ).over(preceding_window)
    return (
        candidate_pairs.withColumn("pairs", preceding_count * col("lines"))
        .filter(col("pairs") > 0)
        .groupBy("first_item", "second_item")
        .agg(F.sum("pairs").alias("pair_count"))
    )
