"""Tests that broadcast and salted joins return the same rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import assert_same_rows
from tillsight.operators import joins
from tillsight.operators.joins import Lookup


@pytest.mark.parametrize("limit", [0, joins.BROADCAST_LIMIT_BYTES])
def test_skewed_join_key_is_distributed_across_partitions(
    spark, many_partitions, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 10)
    df = spark.range(6000, numPartitions=8).selectExpr(
        "id", "struct(if(id % 3 = 0, NULL, id) AS id) AS key"
    )
    lookup_df = (
        df.filter("id < 3000")
        .select("key", col("key.id").cast("string").alias("name"))
        .distinct()
    )
    joined = (
        Lookup.of(lookup_df.fillna("hot"), "key")
        .add_to(df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows(
        (row[:3] for row in joined),
        df.join(lookup_df.fillna("hot"), "key", "left").collect(),
    )
    assert len({row.task for row in joined if row.name == "hot"}) == 8
