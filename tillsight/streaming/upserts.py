"""Upsert the results of a streaming aggregation into a Parquet table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, desc_nulls_last, row_number
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillsight.operators.frames import unpivot_series, union_by_name
from tillsight.session import session_settings
from tillsight.sources.storage import StoragePath
from tillsight.sources.versions import (
    Draft,
    Version,
    require_current_version,
    find_current_version,
    create_draft,
)
from tillsight.streaming.files import Landing

_SNAPSHOT, _CHANGES = "snapshot", "changes"

# State grows with the number of invoices, so store it off-heap in RocksDB unless the session overrides this.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark's streaming deduplication has no map-side combine, so it would shuffle every line of a very large
    invoice to one task. To limit this skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def aggregate_with_distinct(
    stream_df: DataFrame,
    keys: Sequence[str],
    distinct_columns: Mapping[str, str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate a stream with exact distinct counts, which Structured Streaming does not support natively.

    `distinct_columns` maps each count's output name to the column to count. The first occurrence of each value
    in a group is unioned into the stream as a null-padded row and counted, so the other aggregates must ignore
    nulls. State holds one small entry per (group, value) pair and is evenly distributed regardless of group size.
    No watermark is set, because late rows must always be counted.
    """
    values = {
        name: col(column).cast("string") for name, column in distinct_columns.items()
    }
    distinct_df = _deduplicate_stream(
        unpivot_series(stream_df, values, keep=keys, names=("_counted", "_value"))
    )
    distinct_counts = (
        count_if(col("_counted") == name).alias(name) for name in distinct_columns
    )
    return (
        union_by_name([stream_df, distinct_df])
        .groupBy(*keys)
        .agg(*aggregates, *distinct_counts)
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table with one row per key. Upsert cost scales with batch size, not table size.

    Each micro-batch appends its changed rows to a change log, and reads return the latest row for each key.
    Upserts are idempotent: a batch replayed after a restart appends the same rows, which are deduplicated on read.
    Every `snapshot_every` batches, the table is compacted into a new version with an empty change log.
    """

    folder: StoragePath
    keys: Sequence[str]
    snapshot_every: int = 50

    def _current(self) -> Version:
        return require_current_version(self.folder.spark, str(self.folder))

    def _publish(self, draft: Draft, schema: StructType) -> None:
        draft.create_table(
            _CHANGES, StructType([*schema, StructField("batch_id", LongType())])
        )
        draft.publish()

    def start(self, aggregated_df: DataFrame, source: Landing) -> StreamingQuery:
        """Create the table if it does not exist and start a query that upserts each micro-batch's changed rows."""
        spark = self.folder.spark
        if find_current_version(spark, str(self.folder)) is None:
            draft = create_draft(spark, str(self.folder))
            draft.create_table(_SNAPSHOT, aggregated_df.schema)
            self._publish(draft, aggregated_df.schema)

        settings = {
            name: value
            for name, value in _ROCKSDB_STATE_CONFIG.items()
            if spark.conf.get(name, None) is None
        }
        if source.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(source.state_partitions)
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            self.upsert
        )
        with session_settings(spark, settings):
            return source.paced(writer).start(
                checkpointLocation=str(self.folder / "checkpoint")
            )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the change log, compacting the table every `snapshot_every` batches."""
        batch_df.write.mode("append").parquet(
            str(self._current().path / _CHANGES / f"batch_id={batch_id}")
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            draft = create_draft(self.folder.spark, str(self.folder))
            draft.write_table(_SNAPSHOT, self.read())
            self._publish(draft, batch_df.schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = self._current()
        newest_first = Window.partitionBy(*self.keys).orderBy(
            desc_nulls_last("batch_id")
        )
        df = union_by_name([version.read(_SNAPSHOT), version.read(_CHANGES)])
        return (
            df.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age", "batch_id")
        )
