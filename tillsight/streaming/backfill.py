"""Replay a stored table's rows, unchanged, as a file source to backfill a stream from historical data."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.numbers import total
from tillsight.schemas import SHOP_HEADERS
from tillsight.sources.csv_files import write_csv
from tillsight.sources.scratch import new_scratch_dir
from tillsight.sources.storage import StoragePath
from tillsight.streaming.files import Landing

MIN_BATCHES = 3
BATCH_BYTES_PER_CORE = 2**28
INPUT_BYTES_PER_STATE_PARTITION = 2**31


def _build_batched_source(spark: SparkSession, folder: str, batches: int) -> Landing:
    """Build a source whose state partition count and micro-batch size are derived from the total input size.

    The batch size targets at least `batches` micro-batches and is capped at `BATCH_BYTES_PER_CORE` per core.
    """
    path = StoragePath(spark, folder)
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes = path.files().agg(total("length")).first()[0]
    return Landing(
        folder,
        bytes_per_batch=max(
            1, min(math.ceil(total_bytes / batches), num_cores * BATCH_BYTES_PER_CORE)
        ),
        state_partitions=max(num_cores, total_bytes // INPUT_BYTES_PER_STATE_PARTITION),
    )


def create_source_from_table(
    spark: SparkSession, table: str, batches: int = MIN_BATCHES
) -> Landing:
    """Create a file stream source from a Parquet table.

    The table is read in place unless it has fewer files than `batches`, in which case it is copied to smaller files.
    """
    df = spark.read.parquet(table)
    if len(df.inputFiles()) >= batches:
        return replace(
            _build_batched_source(spark, table, batches),
            partitioned=bool(StoragePath(spark, table).children("*=*")),
        )
    landing_dir = new_scratch_dir(spark, "landing")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        landing_dir
    )
    return _build_batched_source(spark, landing_dir, batches)


def create_source_from_shop_rows(
    rows: DataFrame, batches: int = MIN_BATCHES
) -> Landing:
    """Create a file stream source by writing the merged shop rows back to CSV, partitioned by source file."""
    landing_dir = new_scratch_dir(rows.sparkSession, "landing")
    renamed_df = rows.select(
        "source_file",
        *(col(name).alias(header) for header, name in SHOP_HEADERS.items()),
    )
    write_csv(renamed_df, landing_dir, partition_by=["source_file"])
    return _build_batched_source(rows.sparkSession, landing_dir, batches)
