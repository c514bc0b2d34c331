"""Joins against a lookup table with one row per key, whose size and hot keys are only known at run time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillsight.functions.numbers import total
from tillsight.sources.scratch import materialize, materialize_to_storage

BROADCAST_LIMIT_BYTES = 128 * 2**20

# Per-row overhead in a broadcast hash table, excluding the row's values.
_BYTES_PER_ENTRY = 64

ROWS_PER_LANE = 1_000

# Any key outside the 1,024 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = _MOST_LANES = 1_024


@dataclass(frozen=True)
class HotKeys:
    """The most frequent join keys, each with its number of salt buckets (`lanes`) for a shuffle join."""

    lanes: DataFrame | None
    keys: list[str]

    @classmethod
    def among(cls, key_counts: DataFrame, size: str, *keys: str) -> HotKeys:
        """Select the hot keys from a table with each key's row count in the `size` column."""
        num_buckets = least(ceil(col(size) / ROWS_PER_LANE), lit(_MOST_LANES)).alias(
            "_lanes"
        )
        top_keys = (
            key_counts.filter(col(size) > ROWS_PER_LANE)
            .orderBy(desc(size))
            .limit(_MAX_HOT_KEYS)
        )
        hot_df = top_keys.select(struct(*keys).alias("_hot"), num_buckets)
        table = hot_df.toArrow()
        return cls(
            (
                key_counts.sparkSession.createDataFrame(table, hot_df.schema)
                if table.num_rows
                else None
            ),
            list(keys),
        )

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Detect the hot keys by counting a DataFrame's rows per key."""
        return cls.among(
            df.groupBy(*keys).agg(count("*").alias("_rows")), "_rows", *keys
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner or left join, salting hot keys and replicating their lookup rows to every salt bucket."""
        if self.lanes is None:
            return df.join(lookup_df, self.keys, how)
        num_buckets = coalesce("_lanes", lit(1))

        def with_salt(side_df: DataFrame, bucket: Column) -> DataFrame:
            joined = side_df.join(
                broadcast(self.lanes), struct(*self.keys) == col("_hot"), "left"
            )
            return joined.withColumn("_lane", bucket).drop("_hot", "_lanes")

        # The salt must be deterministic across task retries. The partition ID spreads out even identical rows.
        salt = xxhash64(struct(*df.columns).cast("string"), spark_partition_id())
        replicated = with_salt(lookup_df, explode(sequence(lit(0), num_buckets - 1)))
        return (
            with_salt(df, pmod(salt, num_buckets))
            .join(replicated, [*self.keys, "_lane"], how)
            .drop("_lane")
        )


def join_group_summaries(
    df: DataFrame, summaries: DataFrame, size: str, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group summaries, salting the largest groups according to the summaries' `size` column."""
    summaries = materialize_to_storage(summaries)
    return HotKeys.among(summaries, size, *keys).join(df, summaries, how)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, whose estimated size determines the join strategy.

    A table within the broadcast limit is broadcast, which avoids shuffling the large side of the join. A larger
    one uses a shuffle join in which the other side's hot keys are salted.
    """

    rows: DataFrame
    keys: list[str]
    is_small: bool
    matches: str | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str, matches: str | None = None) -> Lookup:
        """Materialize a DataFrame with unique keys and estimate its size.

        `matches` optionally names a column with each key's row count on the other side, which avoids a counting scan.
        """
        rows = materialize(df)
        row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
        size_bytes = rows.agg(total(octet_length(row_text) + _BYTES_PER_ENTRY)).first()[
            0
        ]
        return cls(rows, list(keys), size_bytes <= BROADCAST_LIMIT_BYTES, matches)

    @classmethod
    def of_values(cls, df: DataFrame, key: str) -> Lookup:
        """Build a lookup from the distinct values of a column."""
        return cls.of(df.select(key).distinct(), key)

    def _left_join(self, df: DataFrame, rows: DataFrame) -> DataFrame:
        if self.is_small:
            return df.join(broadcast(rows), self.keys, "left")
        hot_keys = (
            HotKeys.among(self.rows, self.matches, *self.keys)
            if self.matches
            else HotKeys.of(df, *self.keys)
        )
        return hot_keys.join(df, rows, "left")

    def add_to(self, df: DataFrame) -> DataFrame:
        """Left join the lookup's non-key columns onto `df`. They are null for unmatched keys."""
        return self._left_join(df, self.rows)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key exists in the lookup."""
        joined = self._left_join(
            df, self.rows.select(*self.keys, lit(True).alias(flag_col))
        )
        return joined.withColumn(flag_col, col(flag_col).isNotNull())
