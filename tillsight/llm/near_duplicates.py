"""Near-duplicate detection: LSH banding of SetSketch registers, likelihood-based screening, then exact verification.

Identical texts are first collapsed into one node. Each bucket's members are then compared with its smallest node,
the pivot, which connects a cluster of near duplicates of any size in linear time. The remaining pairs are resolved
exhaustively: in each bucket, members outside the largest component are compared with all other members. Both passes
split the work into bounded tiles, so no bucket is truncated or skews a single task, and candidate pairs are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillsight.llm.components import connected_components, relabel
from tillsight.llm.documents import filter_kept_documents, row_key, text_bytes
from tillsight.llm.set_sketch import REGISTER, SetSketcher, shingle_hashes
from tillsight.llm.similarity_tiles import MEMBER_LOAD, SimilarityConfig, TileBatch
from tillsight.llm.tasks import map_columns
from tillsight.operators.joins import Lookup, join_group_summaries
from tillsight.sources.scratch import materialize_to_storage

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()

_BUCKET_KEYS = ["band", "bucket"]


def sketch_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, SHA-256 text ``digest``, ``n_shingles`` and sketch ``registers``."""

    def sketch_batch(texts: pa.Array) -> list[list]:
        sketcher = SetSketcher(config.registers)
        shingle_sets = [
            shingle_hashes(text, config.shingle_words) for text in texts.to_pylist()
        ]
        return [
            [len(hashes) for hashes in shingle_sets],
            [sketcher.sketch(hashes).tobytes() for hashes in shingle_sets],
        ]

    texts = documents.select(
        row_key(),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
        text_bytes().alias("text"),
    )
    return map_columns(
        texts, ["text"], sketch_batch, "n_shingles long, registers binary"
    )


def _find_shared_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per node and band for buckets with multiple nodes, with the smallest node as ``pivot``."""
    band_bytes = config.band_width * REGISTER.itemsize
    banded = nodes.withColumn("band", explode(lit(list(range(config.bands)))))
    bucket = xxhash64(substring("registers", col("band") * band_bytes + 1, band_bytes))
    entries = banded.select("band", bucket.alias("bucket"), "node", "n_shingles")
    buckets = entries.groupBy(*_BUCKET_KEYS).agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return join_group_summaries(
        entries, buckets.filter("size > 1"), "size", _BUCKET_KEYS
    )


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one group per pivot from the nodes in all of its buckets, with the pivot as the only probe."""
    pivot_members = members.select(
        col("pivot").alias("bucket"), "node", "n_shingles"
    ).distinct()
    group_columns = {
        "band": lit(0),
        "component": col("node"),
        "probes": col("node") == col("bucket"),
    }
    return pivot_members.withColumns(group_columns)


def _find_unresolved_buckets(members: DataFrame, components: Lookup) -> DataFrame:
    """Find buckets whose non-pivot members span multiple components. Members outside the largest become probes."""
    non_pivots = members.filter("size > 2 AND node != pivot").select(
        "band", "bucket", "node", "n_shingles"
    )
    labelled = materialize_to_storage(
        relabel(
            non_pivots.withColumn("component", col("node")), "component", components
        )
    )
    component_sizes = labelled.groupBy(*_BUCKET_KEYS, "component").count()
    buckets = component_sizes.groupBy(*_BUCKET_KEYS).agg(
        max_by("component", "count").alias("largest"),
        count("*").alias("parts"),
        F.sum("count").alias("size"),
    )
    unresolved = join_group_summaries(
        labelled, buckets.filter("parts > 1"), "size", _BUCKET_KEYS
    )
    return unresolved.select(
        *labelled.columns, (col("component") != col("largest")).alias("probes")
    )


def _assign_tiles(groups: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Partition each group into a grid of tiles: rows are blocks of probes, columns are blocks of all members."""
    groups = materialize_to_storage(groups)
    load_fraction = least((col("n_shingles") + MEMBER_LOAD) / config.tile_load, lit(1))
    grids = groups.groupBy(*_BUCKET_KEYS).agg(
        count("*").alias("size"),
        ceil(F.sum(when(col("probes"), load_fraction))).alias("rows"),
        ceil(F.sum(load_fraction)).alias("columns"),
    )
    n_rows = col("rows")
    n_columns = col("columns")
    row = pmod(xxhash64("node"), n_rows)
    column = pmod(F.hash("node"), n_columns)
    column_cells = sequence(column, column + (n_rows - 1) * n_columns, n_columns)
    row_cells = sequence(row * n_columns, (row + 1) * n_columns - 1)
    cells = when(col("probes"), array_union(column_cells, row_cells)).otherwise(
        column_cells
    )
    assignments = join_group_summaries(groups, grids, "size", _BUCKET_KEYS).withColumn(
        "cell", explode(cells)
    )
    return assignments.select(
        struct("band", "bucket", "cell").alias("tile"),
        *("node", "component", "n_shingles", "probes"),
        (col("probes") & (expr("cell div columns") == row)).alias("left"),
        (col("cell") % n_columns == column).alias("right"),
    )


def _group_by_tile(members: DataFrame) -> DataFrame:
    fields = [name for name in members.columns if name != "tile"]
    return members.groupBy("tile").agg(collect_list(struct(*fields)).alias("members"))


def _find_component_edges(
    groups: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components by comparing each probe with the other members of its group."""

    def screen_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (tiles.members_in_doubt() for tiles in TileBatch.of(batches, config))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (tiles.confirmed_links() for tiles in TileBatch.of(batches, config))

    sketch_tiles = _group_by_tile(
        _assign_tiles(groups, config).join(
            candidates.select("node", "registers"), "node"
        )
    )
    member_schema = sketch_tiles.select(
        "tile", explode("members").alias("member")
    ).schema
    screened = sketch_tiles.mapInArrow(screen_candidates, member_schema).select(
        "tile", "member.*"
    )
    return _group_by_tile(
        screened.join(candidates.select("node", "text"), "node")
    ).mapInArrow(verify_candidates, "a long, b long")


def _compute_components(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> Lookup:
    """Return a component lookup for every node that is connected to a smaller node."""
    members = materialize_to_storage(_find_shared_buckets(nodes, config))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node")
    node_lookup = Lookup.of(
        candidate_nodes.select("key", "node", "copies"), "key", matches="copies"
    )
    texts = node_lookup.add_to(
        documents.select(row_key(), text_bytes().alias("text"))
    ).filter("node IS NOT NULL")
    candidates = materialize_to_storage(
        texts.select("node", "text")
        .distinct()
        .join(nodes.select("node", "registers"), "node")
    )
    pivot_components = connected_components(
        _find_component_edges(_build_pivot_groups(members), candidates, config)
    )
    return connected_components(
        _find_component_edges(
            _find_unresolved_buckets(members, pivot_components), candidates, config
        ),
        pivot_components,
    )


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the row's ``key``.

    Two documents are linked if the Jaccard similarity of their word shingle sets meets the threshold. A component
    is identified by its smallest id, and exactly one row with that id is kept, even if rows are duplicated.
    Null ids sort last. A null or blank text has no shingles, is never linked and is always kept.
    Rows that share an id are treated as separate documents. Empty input produces empty output.
    """
    sketches = materialize_to_storage(
        sketch_documents(documents, config).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key", "row_no")
    distinct_texts = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "registers")
        .agg(F.min(sort_key).alias("head"), count("*").alias("copies"))
    )
    nodes = materialize_to_storage(
        distinct_texts.withColumns({"node": col("head.row_no"), "key": col("head.key")})
    )

    text_components = nodes.select(
        "digest", "copies", "head", col("node").alias("component")
    )
    text_components = materialize_to_storage(
        relabel(
            text_components, "component", _compute_components(documents, nodes, config)
        )
    )
    representatives = text_components.groupBy("component").agg(
        F.min("head").alias("head"), F.sum("copies").alias("size")
    )
    duplicate_texts = join_group_summaries(
        text_components.drop("head"),
        representatives.filter("size > 1"),
        "size",
        ["component"],
    )
    labelled = join_group_summaries(
        sketches.drop("registers"), duplicate_texts, "copies", ["digest"], "left"
    )
    return labelled.withColumn("head", coalesce("head", sort_key)).select(
        "key.doc_id",
        "n_shingles",
        col("head.key.doc_id").alias("component_id"),
        (col("row_no") == col("head.row_no")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as kept, with all their columns."""
    return filter_kept_documents(documents, find_near_duplicates(documents, config))
