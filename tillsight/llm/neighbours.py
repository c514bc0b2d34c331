"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Each shard
builds its own forest and calibrates the number of leaves to visit against a brute-force search. The forests are
not shuffled at query time: queries are broadcast in blocks of bounded size, candidates are reranked exactly, and
only each task's top results are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tillsight.llm.projection_forest import ProjectionForest
from tillsight.sources.scratch import new_scratch_dir, materialize_to_storage

_SHARD_KEYS = ["dimensions", "shard"]
_INDEX_SCHEMA = (
    "dimensions int, shard long, size long, visits int, recall double, forest binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: neighbour count, target recall, forest parameters and per-task size limits."""

    k: int = 20
    target_recall: float = 0.96
    trees: int = 32
    leaf_size: int = 24
    shard_bytes: int = 2**24
    query_block_bytes: int = 2**24
    seed: int = 0


DEFAULT_SEARCH_CONFIG = SearchConfig()


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with its ``embedding`` cast to a ``vector`` of doubles and its ``dimensions``.

    Rows are dropped if the id is null, or the vector is null, all zeros or has a null or non-finite component.
    Rows that share an id are deduplicated by keeping the lexicographically greatest vector.
    """
    rows = embeddings.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = array_size(array_compact("vector")) == array_size("vector")
    valid_rows = rows.filter(
        col("vec_id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    vectors = valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return vectors.withColumn("dimensions", array_size("vector"))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), vectors.reshape(table.num_rows, -1)


def _estimate_partition_count(vectors: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of `partition_bytes` the vectors and their ids need (at least one)."""
    return math.ceil(
        (vectors.agg(F.sum(8 * (col("dimensions") + 4))).first()[0] or 1)
        / partition_bytes
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def build_index(
    embeddings: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Build an index with one row per shard, holding its ``forest`` and measured ``recall``.

    The index can be saved as a table and reused. It covers every valid vector and has at least one shard per core.
    """
    vectors = materialize_to_storage(select_valid_vectors(embeddings))
    n_shards = max(
        _estimate_partition_count(vectors, config.shard_bytes),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )

    def build_shard_index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        forest = ProjectionForest.grow(
            *_to_numpy_arrays(table),
            config.trees,
            max(config.leaf_size, config.k + 1),
            config.seed,
        )
        n_visits, recall = forest.calibrate(config.k, config.target_recall, config.seed)
        values = [
            *key,
            table.num_rows,
            pa.scalar(n_visits, pa.int32()),
            recall,
            forest.to_bytes(),
        ]
        return pa.table(
            [pa.array([value]) for value in values],
            [*_SHARD_KEYS, "size", "visits", "recall", "forest"],
        )

    sharded = vectors.withColumn("shard", _hash_partition_id(n_shards))
    return materialize_to_storage(
        sharded.repartition(2 * n_shards, *_SHARD_KEYS)
        .groupBy(*_SHARD_KEYS)
        .applyInArrow(build_shard_index, _INDEX_SCHEMA)
    )


def _search_shard(shard_row: pa.StructScalar, k: int) -> pa.RecordBatch:
    """Return the top k matches in one shard's ``forest`` for each of its ``queries``, excluding self-matches."""
    query_ids, vectors = _to_numpy_arrays(
        pa.Table.from_struct_array(shard_row["queries"].values)
    )
    neighbours = ProjectionForest.from_bytes(shard_row["forest"].as_py()).nearest(
        vectors, shard_row["visits"].as_py(), k + 1
    )
    results = []
    for query_id, (ids, scores) in zip(query_ids, neighbours, strict=True):
        match_indices = np.flatnonzero(ids != query_id)[:k]
        results.append(
            (
                np.full(len(match_indices), query_id),
                ids[match_indices],
                scores[match_indices],
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def search_index(
    index: DataFrame, queries: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return up to k approximate neighbours per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Queries use the same schema and validation as embeddings. Each query is matched against vectors of the same
    dimension, excluding the one with its own id. The score is the double-precision inner product, with ties broken
    by the smaller id. The result is empty if there are no queries or no vectors.
    """
    spark = index.sparkSession
    queries = materialize_to_storage(select_valid_vectors(queries))
    n_blocks = _estimate_partition_count(queries, config.query_block_bytes)
    output_dir = new_scratch_dir(spark, "neighbours")
    # Searching more shards per task lets the task-local top-k discard more rows before the shuffle.
    shards = index.select("dimensions", "visits", "forest").coalesce(
        4 * spark.sparkContext.defaultParallelism
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(col("score").desc(), "vec_id")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(shard_row, config.k)
            for batch in batches
            for shard_row in batch.to_struct_array()
        )

    for block in range(n_blocks):
        grouped_queries = queries.filter(_hash_partition_id(n_blocks) == block).groupBy(
            "dimensions"
        )
        query_block = grouped_queries.agg(
            collect_list(struct("vec_id", "vector")).alias("queries")
        )
        candidates = shards.join(broadcast(query_block), "dimensions").mapInArrow(
            search_partition, _RESULT_SCHEMA
        )
        top_k = candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= config.k)
        top_k.write.mode("append").parquet(output_dir)
    return spark.read.schema(top_k.schema).parquet(output_dir)
