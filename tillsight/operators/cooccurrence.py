"""Exact top-N co-occurring items for each item, for baskets of any length.

If A is the basket-by-item matrix of line counts, the pair counts are the cells of the product A'A. A self-join
would shuffle a row for every item pair in a basket, so this module uses blocked matrix multiplication instead:

1. Items are indexed in sort order, and each basket is stored once, as item indices and line counts.
2. Consecutive items are grouped into blocks, and consecutive blocks into tiles of about one task's workload.
   A tile spans whole rows of the product, so it covers all partners of each of its items.
3. A basket is replicated once per tile it overlaps, which distributes very long baskets across tasks. Baskets are
   shuffled in compressed batches, at about two bytes per item, with at most as many replicas as they have items.
4. A skewed block, such as one containing a best-seller, gets its own tile and is sharded by basket.
5. A task multiplies one shard in memory. If the shard is the whole tile, it emits only each item's top
   partners; otherwise it emits partial sums, at most one per cell, for Spark to aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from tillsight.functions.numbers import total
from tillsight.operators import tile_product
from tillsight.operators.joins import Lookup
from tillsight.operators.ordering import with_global_rank
from tillsight.operators.ranking import top_rows_per_group
from tillsight.session import register_module_by_value
from tillsight.sources.scratch import materialize_to_storage

ITEMS_PER_BLOCK = 2_000
ENTRIES_PER_SHARD = 4_000_000

# Over-partition at each level to balance the load across tiles and tasks.
_BLOCKS_PER_TILE = 16
_SHARDS_PER_TASK = 8
_TASKS_PER_CORE = 2

_SHARD_KEYS = ["low_block", "high_block", "shard"]


def _build_item_index(lines: DataFrame) -> Lookup:
    """Assign each item a 0-based index (``number``) in sort order, so indices break ties the same way as items."""
    ranked = with_global_rank(lines.select("item").distinct(), ["item"])
    return Lookup.of(
        ranked.select("item", (col("rank_no") - 1).alias("number")), "item"
    )


def _decode_items(df: DataFrame, item_index: Lookup, column: str) -> DataFrame:
    """Map a column of item indices back to the original items."""
    reverse_index = replace(
        item_index,
        rows=item_index.rows.select("number", col("item").alias(column)),
        keys=["number"],
    )
    return reverse_index.add_to(df.withColumnRenamed(column, "number")).drop("number")


def _build_baskets(indexed_lines: DataFrame) -> DataFrame:
    """Return each multi-item basket's sorted ``items``, line counts (``lines``) and sharding hash (``draw``)."""
    # Aggregating repeated items bounds a basket's length by the catalogue size.
    entries = (
        indexed_lines.groupBy("basket", "number")
        .agg(F.count("*").alias("lines"))
        .repartition("basket")
    )
    baskets = entries.groupBy("basket").agg(
        sort_array(collect_list(struct("number", "lines"))).alias("entries")
    )
    return baskets.filter(size("entries") > 1).select(
        F.hash("basket").alias("draw"),
        col("entries.number").alias("items"),
        "entries.lines",
    )


def _plan_tiling(
    baskets: DataFrame, min_tiles: int, items_per_block: int, entries_per_shard: int
) -> tile_product.Tiling:
    """Partition items into tiles of similar load. An item's load is the total length of the baskets containing it."""
    length = size("items").cast("bigint").alias("length")
    total_load, max_item_index = baskets.agg(
        total(length * length), F.max(array_max("items"))
    ).first()
    tile_count = max(min_tiles, math.ceil(total_load / entries_per_shard))
    block_size = min(
        items_per_block, (max_item_index or 0) // (_BLOCKS_PER_TILE * tile_count) + 1
    )
    entries = baskets.select(length, "items").select(
        "length", explode("items").alias("item")
    )
    tiles = []
    for block, load in sorted(
        entries.groupBy(expr(f"item div {block_size}")).sum("length").collect()
    ):
        if tiles and tiles[-1][2] + load <= total_load / tile_count:
            tiles[-1] = (tiles[-1][0], block, tiles[-1][2] + load)
        else:
            tiles.append((block, block, load))
    low_blocks, high_blocks, loads = np.array(tiles, np.int64).reshape(-1, 3).T
    return tile_product.Tiling(
        block_size, low_blocks, high_blocks, (loads - 1) // entries_per_shard + 1
    )


def build_sharded_tiles(
    lines: DataFrame,
    items_per_block: int = ITEMS_PER_BLOCK,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    item_index: Lookup | None = None,
) -> DataFrame:
    """Pack lines of ``basket`` and ``item`` into basket batches, each assigned to one shard of one tile."""
    register_module_by_value(tile_product.__name__)
    baskets = materialize_to_storage(
        _build_baskets((item_index or _build_item_index(lines)).add_to(lines))
    )
    min_tasks = _TASKS_PER_CORE * lines.sparkSession.sparkContext.defaultParallelism
    tiling = _plan_tiling(
        baskets, _SHARDS_PER_TASK * min_tasks, items_per_block, entries_per_shard
    )
    batches = baskets.mapInArrow(
        partial(tile_product.pack_baskets, tiling=tiling),
        tile_product.BASKET_BATCH_SCHEMA,
    )
    # Tiles are compute-heavy relative to their size in bytes, so their partitions must not be coalesced by size.
    return batches.repartition(
        max(min_tasks, int(tiling.shard_counts.sum()) // _SHARDS_PER_TASK), *_SHARD_KEYS
    )


def top_cooccurring_items(
    lines: DataFrame,
    basket: str,
    item: str,
    count: int = 10,
    items_per_block: int = ITEMS_PER_BLOCK,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return each item's top `count` partners as rows of ``item``, ``rank_no``, ``partner`` and ``pair_count``.

    Items are strings, and ties are broken by ascending partner. A basket with two lines of one item and three of
    another adds six to their count. The block and shard sizes bound task memory and never affect the result.
    """
    multiply_shard = tile_product.multiply_shard
    products_per_batch = tile_product.PRODUCTS_AT_ONCE

    def multiply(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return multiply_shard(
            pa.Table.from_batches(list(shard)), count, products_per_batch
        )

    lines = lines.select(basket, item).toDF("basket", "item").dropna()
    item_index = _build_item_index(lines)
    tiles = build_sharded_tiles(lines, items_per_block, entries_per_shard, item_index)
    cells = tiles.groupBy(*_SHARD_KEYS).applyInArrow(multiply, tile_product.CELL_SCHEMA)
    pair_counts = cells.groupBy("item", "partner").agg(
        F.sum("pair_count").alias("pair_count")
    )
    top_pairs = top_rows_per_group(
        pair_counts, "item", [desc("pair_count"), "partner"], count
    )
    # A lookup too large to broadcast scans the other side of the join twice, so materialize that side first.
    top_pairs = top_pairs if item_index.is_small else materialize_to_storage(top_pairs)
    return _decode_items(
        _decode_items(top_pairs, item_index, "item"), item_index, "partner"
    ).select(*top_pairs.columns)
