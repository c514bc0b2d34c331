"""Shared helpers for document operators: column accessors, row keys and keep/drop filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from tillsight.operators.joins import Lookup


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_bytes() -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def valid_text() -> Column:
    """Return the text as valid UTF-8, treating null as empty and replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key(*extra_columns: Column) -> Column:
    """Build a join key that is stable across scans: the ID, plus a hash to disambiguate duplicate or null IDs."""
    return struct(
        document_id(), xxhash64(text_bytes(), *extra_columns).alias("variant")
    ).alias("key")


def filter_kept_documents(documents: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one document, with all its columns, for each ``key`` that has a decision with ``kept`` set to true.

    The lookup holds only keys with a dropped row. If it is small enough to broadcast, the text is not shuffled.
    """
    per_key_df = decisions_df.groupBy("key").agg(
        F.max("kept").alias("one_stays"),
        F.min("kept").alias("all_stay"),
        count("*").alias("repeats"),
    )
    drop_lookup = Lookup.of(
        per_key_df.filter(~col("all_stay")).drop("all_stay"), "key", matches="repeats"
    )
    # Nest the input columns in a struct to avoid name collisions with the helper columns.
    flagged_df = drop_lookup.add_to(
        documents.select(struct("*").alias("row"), row_key())
    )
    unmatched_df = flagged_df.filter(col("one_stays").isNull()).select("row.*")
    if drop_lookup.rows.filter("one_stays").isEmpty():
        return unmatched_df
    row_num = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return unmatched_df.union(
        flagged_df.filter("one_stays")
        .withColumn("place", row_num)
        .filter("place = 1")
        .select("row.*")
    )
