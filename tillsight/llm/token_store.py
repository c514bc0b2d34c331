"""Store a tokenised corpus as wavelet matrices that support reading, counting and locating token ids.

A store is a directory. ``shards/`` has one Zstandard-compressed Parquet file per shard, whose single row holds the
bit planes, their rank directories, and the ids and lengths of its documents. ``manifest/`` is written last and records
each shard's global offset. Spark's writer commits the files, so writes work on any storage and tolerate task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.documents import document_id, valid_text
from tillsight.llm.tasks import PerWorker, lengths_to_offsets
from tillsight.llm.text_encoder import TextEncoder
from tillsight.llm.wavelet_matrix import (
    COUNT_DTYPE,
    WORD_DTYPE,
    BitPlane,
    WaveletMatrix,
)
from tillsight.operators.joins import Lookup
from tillsight.operators.ordering import with_running_totals

SHARD_TOKENS = 2**21

_SHARD_SCHEMA = "shard long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>, ranks array<binary>"
_MANIFEST_SCHEMA = "shard long, n_ids long, shard_start long"
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Shard:
    """In-memory representation of one shard file."""

    number: int
    doc_ids: pa.Array
    borders: np.ndarray
    matrix: WaveletMatrix

    def to_row(self) -> dict:
        return {
            "shard": self.number,
            "n_ids": self.matrix.length,
            "doc_ids": self.doc_ids.to_pylist(),
            "lengths": np.diff(self.borders),
            "planes": [plane.words.tobytes() for plane in self.matrix.planes],
            "ranks": [plane.ones_before.tobytes() for plane in self.matrix.planes],
        }

    @classmethod
    def from_row(cls, row: dict) -> Shard:
        buffers = zip(row["planes"], row["ranks"], strict=True)
        planes = [
            BitPlane(np.frombuffer(bits, WORD_DTYPE), np.frombuffer(ranks, COUNT_DTYPE))
            for bits, ranks in buffers
        ]
        doc_ids = pa.array(row["doc_ids"], pa.int64())
        return cls(
            row["shard"],
            doc_ids,
            lengths_to_offsets(row["lengths"]),
            WaveletMatrix(row["n_ids"], planes),
        )


def _batch_by_token_count(
    documents: Iterator[tuple], min_tokens: int
) -> Iterator[list[tuple]]:
    """Batch (doc id, token ids) pairs, yielding each batch once it reaches `min_tokens`. The last may be smaller."""
    batch, token_count = [], 0
    for document in documents:
        batch.append(document)
        token_count += len(document[1]) + 1
        if token_count >= min_tokens:
            yield batch
            batch, token_count = [], 0
    if batch:
        yield batch


@dataclass(frozen=True)
class TokenStore:
    """Handle to a persisted token store."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        tokenizer_path: str,
        path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Encode each text, append `end_id`, and write the token ids to a new directory in ascending ``doc_id`` order.

        Documents are never split, so a very long one produces an oversized shard. A null or empty text encodes to
        just `end_id`. Null ids sort first. Rows with duplicate ids are all written, ordered by a hash of their text.
        Empty input produces a store with no shards. The texts are shuffled once.
        """
        encoder = PerWorker(
            documents.sparkSession,
            TextEncoder,
            Path(tokenizer_path).read_text(encoding="utf-8"),
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))
        end_token = np.array([end_id], np.int32)

        def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                yield from zip(
                    batch["doc_id"].to_pylist(),
                    encoder.get().encode(batch["text"]),
                    strict=True,
                )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, docs in enumerate(
                _batch_by_token_count(encode_documents(batches), shard_tokens),
                first_shard_id,
            ):
                doc_ids, doc_tokens = zip(*docs)
                matrix = WaveletMatrix.of(
                    np.concatenate(
                        [part for ids in doc_tokens for part in (ids, end_token)]
                    )
                )
                shard = Shard(
                    shard_id,
                    pa.array(doc_ids),
                    lengths_to_offsets([len(ids) + 1 for ids in doc_tokens]),
                    matrix,
                )
                yield pa.RecordBatch.from_pylist([shard.to_row()], arrow_schema)

        # Use the input partition id as the final tie-breaker, so even a heavily duplicated row is spread across tasks.
        texts_df = documents.select(
            document_id(), valid_text(), spark_partition_id().alias("origin")
        )
        sort_keys = ["doc_id", xxhash64("text"), "origin"]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(f"{path}/shards")

        store = cls(documents.sparkSession, path)
        sizes_df = with_running_totals(
            store.shards.select("shard", "n_ids"), ["shard"], ["n_ids"]
        )
        shard_start = (col("running_n_ids") - col("n_ids")).alias("shard_start")
        sizes_df.select("shard", "n_ids", shard_start).write.parquet(f"{path}/manifest")
        return store

    @property
    def shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    @property
    def manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def _from_each(
        self,
        shards: DataFrame,
        extract_columns: Callable[[Shard], Sequence],
        schema: str,
    ) -> DataFrame:
        """Apply `extract_columns` to each shard and return the rows with a leading ``shard`` column."""
        output_schema = StructType.fromDDL(f"shard long, {schema}")
        arrow_schema = to_arrow_schema(output_schema)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    shard = Shard.from_row(batch.slice(row_index, 1).to_pylist()[0])
                    columns = extract_columns(shard)
                    yield pa.record_batch(
                        [np.full(len(columns[0]), shard.number), *columns],
                        schema=arrow_schema,
                    )

        return shards.mapInArrow(read_shards, output_schema)

    def with_start(self, df: DataFrame) -> DataFrame:
        """Replace ``shard`` and ``offset`` with ``start``, the global position. Drop unneeded columns first."""
        joined_df = (
            Lookup.of(self.manifest.select("shard", "shard_start"), "shard")
            .add_to(df)
            .drop("shard")
        )
        return joined_df.withColumn("start", col("shard_start") + col("offset")).drop(
            "shard_start", "offset"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``shard``, ``doc_id``, in-shard ``offset``, ``n_tokens`` and ``ids``.

        ``ids`` holds the token ids packed as little-endian uint32.
        """

        def unpack_documents(shard: Shard) -> list:
            ids = shard.matrix.values().astype("<u4")
            packed_ids = [
                ids[start:end].tobytes() for start, end in pairwise(shard.borders)
            ]
            return [
                shard.doc_ids,
                shard.borders[:-1],
                np.diff(shard.borders),
                packed_ids,
            ]

        return self._from_each(
            self.shards,
            unpack_documents,
            "doc_id long, offset long, n_tokens long, ids binary",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count occurrences of a small set of tokens, using two rank queries per token, plane and shard."""
        unique_ids = sorted(set(token_ids))
        shard_counts_df = self._from_each(
            self.shards,
            lambda shard: [unique_ids, list(map(shard.matrix.count, unique_ids))],
            "token_id long, count long",
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Find every occurrence of a token using select queries.

        Each row has the ``doc_id``, the position within that document (``place``) and the global position (``start``).
        """

        def locate_token(shard: Shard) -> list:
            offsets = shard.matrix.positions(token_id)
            doc_indices = np.searchsorted(shard.borders, offsets, "right") - 1
            return [
                shard.doc_ids.take(doc_indices),
                offsets - shard.borders[doc_indices],
                offsets,
            ]

        return self.with_start(
            self._from_each(
                self.shards, locate_token, "doc_id long, place long, offset long"
            )
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``, such as a training sequence.

        Only the shards that overlap the range are read.
        """
        shard_start = col("shard_start")
        overlapping_df = self.manifest.where(
            (shard_start < end) & (shard_start + col("n_ids") > start)
        )
        start_by_shard = dict(overlapping_df.select("shard", "shard_start").collect())

        def read_range(shard: Shard) -> list:
            base_offset = start_by_shard[shard.number]
            offsets = np.arange(
                max(start - base_offset, 0), min(end - base_offset, shard.matrix.length)
            )
            return [base_offset + offsets, shard.matrix.access(offsets)]

        shards_df = self.shards.where(col("shard").isin(list(start_by_shard)))
        return self._from_each(
            shards_df, read_range, "position long, token_id long"
        ).drop("shard")
