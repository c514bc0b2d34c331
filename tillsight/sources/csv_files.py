"""Read and write spreadsheet-style CSV: a header row, quotes escaped by doubling, and multiline quoted fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from tillsight.operators.ordering import with_row_sequence
from tillsight.sources.scratch import materialize

LATIN_1 = "ISO-8859-1"

# Multiline CSV is not splittable, so cap the file size to limit the input of each read task.
ROWS_PER_FILE = 2_000_000

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": ROWS_PER_FILE,
}

# By default Spark reads both an empty field and "" as null. Setting nullValue to a sentinel that never occurs
# in the data (two Unicode noncharacters) makes only the empty field null.
READ_OPTIONS = {**_DIALECT, "multiLine": True, "nullValue": "\ufdd0\ufdd1"}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory, preserving whitespace and distinguishing nulls from empty strings."""
    df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read a CSV file or directory into a DataFrame.

    Without a schema all columns are strings, unless ``inferSchema`` is set, which costs an extra pass over the data.
    """
    return spark.read.options(**{**READ_OPTIONS, **options}).csv(path, schema=schema)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` losslessly, failing on malformed records."""
    return read_csv(spark, path, schema, lineSep="\n", mode="FAILFAST")


def alias_header_columns(headers: Mapping[str, str]) -> list[Column]:
    """Return columns that alias file headers, which may contain dots and spaces, to their mapped names."""
    return [col(f"`{header}`").alias(name) for header, name in headers.items()]


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``row_seq``, a global row number ordered by file path and position within the file."""
    metadata_df = scan_df.withColumns(
        {
            "source_file": col("_metadata.file_name"),
            "_path": col("_metadata.file_path"),
            "_block": col("_metadata.file_block_start"),
            "_position": monotonically_increasing_id(),
        }
    )
    numbered_df = with_row_sequence(
        materialize(metadata_df), parts=["_path", "_block"], position="_position"
    )
    return numbered_df.drop("_path", "_block", "_position")
