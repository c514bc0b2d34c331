"""File-based sources and sinks, and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillsight.operators.frames import create_literal_frame
from tillsight.sources.storage import StoragePath
from tillsight.sources.versions import (
    Draft,
    Version,
    find_current_version,
    create_draft,
    list_published_paths,
)


@dataclass(frozen=True)
class Landing:
    """A landing directory and the settings for reading it as a stream.

    With an `interval` such as ``"1 minute"``, the stream keeps running and polls for new files at that interval.
    Without one, it processes the available files and stops, which suits scheduled runs. Both modes resume from
    the checkpoint.

    `state_partitions` is the number of state store partitions for aggregations and defaults to the session's shuffle
    partitions. It cannot change after the stream first starts. Micro-batches can be limited by file count or by
    bytes, but not both. Set `partitioned` if the subdirectory names encode partition columns.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None
    bytes_per_batch: int | None = None
    partitioned: bool = False

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataStreamReader:
        reader = spark.readStream.schema(schema).option(
            "recursiveFileLookup", not self.partitioned
        )
        # By default Spark ignores files over a week older than the newest, but late-arriving files must be processed.
        reader = reader.option("maxFileAge", "36500d")
        rate_limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        return reader.options(
            **{name: limit for name, limit in rate_limits.items() if limit}
        )

    def paced(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints in one directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = StoragePath(spark, output_dir)

    @abstractmethod
    def start(self, source: Landing) -> list[StreamingQuery]:
        """Start or resume ingesting files from the source."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""


@dataclass(frozen=True)
class MultiTableSink:
    """A sink that writes one stream to multiple tables, reading the source files only once.

    Each micro-batch publishes one version, so its tables are committed atomically. Commits are idempotent: a
    published batch that is replayed after a restart is skipped, and a partially written batch is never visible.
    """

    folder: StoragePath

    @property
    def latest(self) -> Version | None:
        return find_current_version(self.folder.spark, str(self.folder))

    def start(
        self,
        stream_df: DataFrame,
        source: Landing,
        write_batch: Callable[[DataFrame, Draft], None],
    ) -> StreamingQuery:
        """Start the query, calling `write_batch` to write each micro-batch's tables to a draft.

        A new sink first commits an empty batch to initialize the tables.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_version = self.latest
            if latest_version is None or latest_version.notes["batch_id"] < batch_id:
                draft = create_draft(self.folder.spark, str(self.folder))
                batch_df.persist()
                try:
                    write_batch(batch_df, draft)
                finally:
                    batch_df.unpersist()
                draft.publish(batch_id=batch_id)

        commit_batch(
            create_literal_frame(self.folder.spark, [], stream_df.schema.toDDL()),
            batch_id=-1,
        )
        writer = stream_df.writeStream.foreachBatch(commit_batch)
        return source.paced(writer).start(
            checkpointLocation=str(self.folder / "checkpoint")
        )

    def appended(self, table: str) -> DataFrame:
        """Read the rows appended to a table across all published batches."""
        paths = (str(path / table) for path in list_published_paths(self.folder))
        return self.folder.spark.read.schema(self.latest.read(table).schema).parquet(
            *paths
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
