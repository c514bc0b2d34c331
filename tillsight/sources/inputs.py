"""Readers for job inputs that detect the format from the path.

Another job's output directory is detected by its published version. Where raw source files are also accepted,
a path is treated as a Parquet table if it, or any file under it, ends in ``.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when, xxhash64
from pyspark.sql.types import DecimalType

from tillsight.functions.numbers import is_finite
from tillsight.functions.parsing import parse_integer
from tillsight.operators.ordering import with_row_sequence
from tillsight.schemas import (
    PRICE_TYPE,
    RAW_LINES,
    RETAIL_HEADERS,
    SHOP_HEADERS,
    SPEND_HEADERS,
)
from tillsight.sources.csv_files import alias_header_columns, read_csv, with_file_order
from tillsight.sources.storage import StoragePath
from tillsight.sources.uploads import decode_retail_files
from tillsight.sources.versions import find_current_version
from tillsight.sources.warehouse import Warehouse

TRANSACTIONS = "retail_transactions"
RAW_EXPORT = "retail_raw"
RECORDS = "records"
SHOP_FILE_SCHEMA = ", ".join(f"`{header}` string" for header in SHOP_HEADERS)

# Relative tolerance for comparing a float with the decimal it represents.
_FLOAT_TOLERANCE = 1e-14


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return (
        path.rstrip("/").endswith(".parquet")
        or not StoragePath(spark, path).files("*.parquet").isEmpty()
    )


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored invoice lines, the input to most queries, from the data directory."""
    return read_table(spark, data_dir, TRANSACTIONS)


def read_stored_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read stored invoice lines from a Parquet table or a warehouse directory."""
    version = find_current_version(spark, path)
    return (
        spark.read.parquet(path) if version is None else Warehouse(version).transactions
    )


def _parse_price(export_df: DataFrame) -> tuple[Column, Column]:
    """Return the price as a decimal, and a flag for finite values that `PRICE_TYPE` cannot represent exactly."""
    source_type = export_df.schema["unit_price"].dataType
    price = col("unit_price")
    if isinstance(source_type, DecimalType):
        if (
            source_type.scale <= PRICE_TYPE.scale
            and source_type.precision - source_type.scale
            <= PRICE_TYPE.precision - PRICE_TYPE.scale
        ):
            return price, lit(False)
    elif source_type.typeName() != "double":
        price = price.cast("string")
    decimal_price = price.try_cast(PRICE_TYPE)
    double_price = price.try_cast("double")
    is_lossless = F.abs(
        decimal_price.cast("double") - double_price
    ) <= _FLOAT_TOLERANCE * F.abs(double_price)
    return decimal_price, is_finite(double_price).eqNullSafe(
        True
    ) & ~is_lossless.eqNullSafe(True)


def has_unrepresentable_price(export_df: DataFrame) -> Column:
    """Return a condition that is true where casting the price to `PRICE_TYPE` would overflow or round it."""
    return _parse_price(export_df)[1]


def cast_to_raw_schema(export_df: DataFrame) -> DataFrame:
    """Rename and cast an export that has ``row_seq`` to `RAW_LINES`. Invalid values, including NaN, become null.

    Columns may use the source file headers, and IDs and quantities may be floats or strings such as ``123.0``.
    Prices are never rounded: any price flagged by `has_unrepresentable_price` raises an error.
    """
    export_df = export_df.withColumnsRenamed(RETAIL_HEADERS)
    string_columns = {
        name for name, data_type in export_df.dtypes if data_type == "string"
    }
    price, is_unrepresentable = _parse_price(export_df)
    price_error = raise_error(
        concat(
            col("unit_price").cast("string"), lit(f" is no {PRICE_TYPE.simpleString()}")
        )
    )
    columns = {
        field.name: col(field.name).try_cast(field.dataType) for field in RAW_LINES
    }
    columns |= {
        name: parse_integer(col(name))
        for name in ("quantity", "customer_id")
        if name in string_columns
    }
    columns["unit_price"] = when(is_unrepresentable, price_error).otherwise(price)
    return export_df.withColumns(columns).select(*columns)


def file_order(spark: SparkSession, path: str) -> str:
    """Return the column that orders input files: the file ID for an uploads table, the file path for a directory."""
    return "file_id" if _is_parquet(spark, path) else "file_name"


def read_export_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records with ``row_seq`` from a Parquet table, the file ingestion output, or workbooks and CSV files."""
    if version := find_current_version(spark, path):
        records_df = version.read(RECORDS)
        order_column = version.notes.get("file_order", "file_name")
    elif _is_parquet(spark, path):
        return spark.read.parquet(path).withColumnsRenamed(RETAIL_HEADERS)
    else:
        records_df = decode_retail_files(
            read_uploaded_files(spark, path, "retail")
        ).records
        order_column = "file_name"
    return with_row_sequence(
        records_df, parts=[order_column, "sheet_no"], position="record_no"
    )


def read_raw_export(spark: SparkSession, path: str) -> DataFrame:
    """Read raw invoice lines from any source that `read_export_records` supports."""
    return cast_to_raw_schema(read_export_records(spark, path))


def read_external_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read invoice lines from externally written UTF-8 CSV, with either source headers or table column names."""
    return cast_to_raw_schema(with_file_order(read_csv(spark, path).drop("row_seq")))


def read_house_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read house sales from a Parquet table or the workbook ingestion output."""
    version = find_current_version(spark, path)
    return spark.read.parquet(path) if version is None else version.read(RECORDS)


def read_uploaded_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read binary files: one feed from an uploads table, or every file in a directory, identified by path."""
    if _is_parquet(spark, path):
        return spark.read.parquet(path).filter(col("feed") == feed)
    return (
        StoragePath(spark, path)
        .files()
        .select(
            xxhash64("path").alias("file_id"),
            col("path").alias("file_name"),
            col("content").alias("file_bytes"),
        )
    )


def read_shop_rows(
    spark: SparkSession, path: str, split_files: bool = False
) -> DataFrame:
    """Read the rows of the shop's monthly files as strings, from a Parquet table or a directory of CSV files.

    `split_files` lets Spark split a large file across tasks, which is safe only if no field contains a line break.
    """
    if _is_parquet(spark, path):
        return spark.read.parquet(path)
    df = with_file_order(
        read_csv(
            spark,
            path,
            SHOP_FILE_SCHEMA,
            enforceSchema=False,
            multiLine=not split_files,
        )
    )
    return df.select("row_seq", "source_file", *alias_header_columns(SHOP_HEADERS))


def read_member_spend(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read usage and spend per member from a Parquet table or CSV. Extra CSV columns are ignored.

    For CSV input, the five measures are cast to double unless `infer_types` is set, and ``row_seq`` is added
    if it is missing.
    """
    if _is_parquet(spark, path):
        return spark.read.parquet(path)
    df = read_csv(spark, path, inferSchema=infer_types)
    numbered_df = df if "row_seq" in df.columns else with_file_order(df)
    measures = [
        col(name) if infer_types else col(name).try_cast("double")
        for name in SPEND_HEADERS.values()
    ]
    return numbered_df.withColumnsRenamed(SPEND_HEADERS).select(
        col("row_seq").cast("bigint"), *measures
    )
