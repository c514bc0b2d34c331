"""Helpers for reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def create_literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as bin edges or model coefficients, whose rows are embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into exactly one row. Columns from an empty DataFrame are null."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in columns.items()]


def prepend_labels(df: DataFrame, **labels: Any) -> DataFrame:
    """Prepend literal columns that identify the DataFrame's rows after a union."""
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")


def with_placeholder_row(df: DataFrame, **labels: str) -> DataFrame:
    """Add a row that is null except for the labels, so that a group appears even if it has no rows."""
    return union_by_name(
        [
            df,
            prepend_labels(df.sparkSession.range(1, numPartitions=1), **labels).select(
                *labels
            ),
        ]
    )


def unpivot_series(
    df: DataFrame,
    series: Mapping[str, Column],
    keep: Sequence[str] = (),
    names: tuple[str, str] = ("series", "value"),
) -> DataFrame:
    """Unpivot the series to long format and drop null values, so that all series can be processed in one pass."""
    wide_df = df.select(*keep, *alias_columns(series))
    return wide_df.unpivot(list(keep), list(series), *names).where(
        col(names[1]).isNotNull()
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown for later filters on them.

    Pushdown would inline the expressions into the filter and evaluate them twice. Wrapping them in a single-row
    generator prevents this, because Spark cannot push a filter on a generator's output below it.
    """
    wrapped = df.withColumn("_costly", explode(array(struct(*alias_columns(columns)))))
    return wrapped.withColumns({name: col("_costly")[name] for name in columns}).drop(
        "_costly"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types. An invalid cast is an error."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all aggregation and ranking is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate, such as the latest date, as a scalar subquery usable without a join."""
    return df.agg(aggregate).scalar()
