"""Exact deduplication using composable polynomial fingerprints and chunk-by-chunk verification.

The fingerprint of bytes b is ``sum(b[i] * base**i) mod p``, so ``H(x + y) = H(x) + base**len(x) * H(y)``. The
chunks of a very large document can therefore be hashed in separate tasks, shifted by their offsets and summed.

Fingerprints only identify candidates. Each candidate is compared with its group's leader, and hash collisions move
to a new group, repeating until none remain. Texts with a unique fingerprint are never compared.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    struct,
    substr,
    substring,
    when,
)

from tillsight.llm.documents import filter_kept_documents, row_key, text_bytes
from tillsight.llm.tasks import PerWorker, map_columns
from tillsight.operators.frames import alias_columns
from tillsight.operators.joins import Lookup, join_group_summaries
from tillsight.sources.scratch import materialize_to_storage

MODULUS = 2**61 - 1
BASE = 0x1C6F_3A5D_92B7_E481
CHUNK_BYTES = 2**16

_LIMB_BITS = 21
_TEXTS_PER_SALT = 64
_MAX_SALT_BUCKETS = 2**16
_GROUP_KEYS = ["length", "fingerprint", "attempt"]


class PolynomialHasher:
    """Polynomial hash of byte chunks. Powers are split into three limbs to keep floating-point dot products exact."""

    def __init__(self, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS):
        powers = accumulate(
            repeat(BASE), lambda power, base: power * base % modulus, initial=1
        )
        shifts = _LIMB_BITS * np.arange(3)[:, None]
        self._limbs = (
            (np.fromiter(powers, np.int64, chunk_bytes) >> shifts) % 2**_LIMB_BITS
        ).astype(float)
        self._modulus = modulus

    def term(self, chunk: bytes, offset: int = 0) -> int:
        """Return the fingerprint contribution of a chunk that starts at byte `offset`."""
        low, middle, high = map(
            int,
            self._limbs[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8).astype(float),
        )
        value = low + (middle << _LIMB_BITS) + (high << 2 * _LIMB_BITS)
        return value * pow(BASE, offset, self._modulus) % self._modulus


def _explode_chunks(df: DataFrame, column: str, chunk_bytes: int) -> DataFrame:
    """Explode a binary column into ``offset`` and ``chunk`` rows; an empty value yields one empty chunk."""
    offsets = sequence(lit(0), greatest(F.length(column) - 1, lit(0)), lit(chunk_bytes))
    exploded_df = df.withColumn("offset", explode(offsets))
    return exploded_df.withColumn(
        "chunk", substring(column, col("offset") + 1, chunk_bytes)
    ).drop(column)


def compute_fingerprints(
    documents: DataFrame,
    carry: Mapping | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
) -> DataFrame:
    """Compute each row's ``key``, ``row_no``, ``length``, ``fingerprint`` and ``carried`` struct in a single scan.

    The first chunk is hashed map-side. Only the remaining chunks of long texts are repartitioned across tasks.
    """
    if not 0 < chunk_bytes <= 2**24:
        raise ValueError("A chunk must hold between 1 byte and 16 MB.")
    hasher = PerWorker(documents.sparkSession, PolynomialHasher, chunk_bytes, modulus)

    def hash_batch(chunks: pa.Array, offsets: pa.Array) -> list[list[int]]:
        return [list(map(hasher.get().term, chunks.to_pylist(), offsets.to_pylist()))]

    def hash_chunks(chunks_df: DataFrame) -> DataFrame:
        return map_columns(chunks_df, ["chunk", "offset"], hash_batch, "term long")

    split_df = documents.select(
        row_key(),
        struct(
            F.length(text_bytes()).alias("n_bytes"), *alias_columns(carry or {})
        ).alias("carried"),
        substring(text_bytes(), 1, chunk_bytes).alias("chunk"),
        lit(0).alias("offset"),
        substr(text_bytes(), lit(chunk_bytes + 1)).alias("tail"),
    )
    heads_df = materialize_to_storage(
        hash_chunks(split_df).withColumn("row_no", monotonically_increasing_id())
    )
    length = col("carried.n_bytes")
    tails_df = _explode_chunks(
        heads_df.filter(length > chunk_bytes).select("row_no", "tail"),
        "tail",
        chunk_bytes,
    )
    repartitioned_df = tails_df.withColumn(
        "offset", col("offset") + chunk_bytes
    ).repartition("row_no", "offset")
    tail_sums_df = (
        hash_chunks(repartitioned_df)
        .groupBy("row_no")
        .agg(F.sum(col("term").cast("decimal(28,0)")).alias("rest"))
    )
    fingerprint = ((coalesce("rest", lit(0)) + col("term")) % modulus).cast("bigint")
    return heads_df.join(tail_sums_df, "row_no", "left").select(
        "key",
        "row_no",
        length.alias("length"),
        fingerprint.alias("fingerprint"),
        "carried",
    )


def _add_group_leaders(df: DataFrame) -> DataFrame:
    """Add the ``leader`` and ``group_size`` of each row's group. Only groups with multiple rows are joined."""
    row_id = struct("key", "row_no")
    groups_df = df.groupBy(*_GROUP_KEYS).agg(
        F.max(row_id).alias("leader"), F.count("*").alias("group_size")
    )
    joined_df = join_group_summaries(
        df, groups_df.filter("group_size > 1"), "group_size", _GROUP_KEYS, "left"
    )
    return joined_df.withColumns(
        {"leader": coalesce("leader", row_id), "group_size": nvl("group_size", lit(1))}
    )


def _find_hash_collisions(
    documents: DataFrame, candidates_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of candidates whose text differs from their group leader's in any chunk.

    Large groups are salted to avoid skew, and the leader's chunks are replicated to every salt bucket.
    """
    num_salts = least(
        ceil(col("group_size") / _TEXTS_PER_SALT), lit(_MAX_SALT_BUCKETS)
    ).alias("lanes")
    per_key_df = candidates_df.groupBy(
        "key", col("leader.key").alias("leader"), num_salts
    ).count()
    lookup = Lookup.of(per_key_df, "key", matches="count")
    texts_df = lookup.add_to(
        documents.select(row_key(), text_bytes().alias("body"))
    ).filter("lanes IS NOT NULL")
    chunks_df = _explode_chunks(texts_df, "body", chunk_bytes).distinct()
    is_leader = col("key") == col("leader")
    salts = when(is_leader, sequence(lit(0), col("lanes") - 1)).otherwise(
        array(pmod(F.hash("key"), "lanes"))
    )
    window = Window.partitionBy("leader", "offset", "lane").orderBy(is_leader.desc())
    leader_chunk = first("chunk").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    compared_df = chunks_df.withColumn("lane", explode(salts)).withColumn(
        "differs", col("chunk") != leader_chunk
    )
    return compared_df.filter("differs").select("key", "differs").distinct()


def find_exact_duplicates(
    documents: DataFrame,
    carry: Mapping | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``n_bytes`` and ``key``.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps exactly one row, the one
    with the largest ID; null IDs sort lowest. Repeated rows are counted individually. Empty input gives empty output.
    `carry` maps names to expressions over the input to pass through to the output, which saves a scan.
    """
    hashed_df = materialize_to_storage(
        compute_fingerprints(documents, carry, chunk_bytes, modulus).withColumn(
            "attempt", lit(0)
        )
    )
    for attempt in count():
        grouped_df = _add_group_leaders(hashed_df)
        candidates_df = grouped_df.filter(
            (col("attempt") == attempt) & (col("group_size") > 1)
        )
        collisions_df = materialize_to_storage(
            _find_hash_collisions(documents, candidates_df, chunk_bytes)
        )
        if collisions_df.isEmpty():
            break
        next_attempt = when(col("differs"), attempt + 1).otherwise(col("attempt"))
        hashed_df = materialize_to_storage(
            hashed_df.join(collisions_df, "key", "left")
            .withColumn("attempt", next_attempt)
            .drop("differs")
        )
    return grouped_df.select(
        "key.doc_id",
        col("leader.key.doc_id").alias("keep_id"),
        "group_size",
        (col("row_no") == col("leader.row_no")).alias("kept"),
        "carried.*",
        "key",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents, returning the rows that `find_exact_duplicates` keeps with all their columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))
