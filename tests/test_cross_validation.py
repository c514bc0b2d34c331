"""Tests for fold assignment, out-of-fold scores and cross-validation metrics."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import collect_by_key
from tillsight.models import splits
from tillsight.retail import churn


def test_stratified_folds_are_balanced_regardless_of_partitioning(
    spark, many_partitions
):
    input_df = spark.range(103).selectExpr("id", "int(id % 10 = 0) AS y")
    folds_df, repartitioned_df = (
        splits.with_stratified_folds(df, "id", "y", 5)
        for df in (input_df, input_df.repartition(3))
    )
    assert collect_by_key(folds_df, "id", "fold") == collect_by_key(
        repartitioned_df, "id", "fold"
    )
    sizes = collect_by_key(
        folds_df.groupBy("y", "fold").count(), ["y", "fold"], "count"
    )
    assert sorted(sizes.values()) == [2, 2, 2, 2, 3, 18, 18, 18, 19, 19] and min(
        sizes
    ) == (0, 1)


def _make_customers(spark, num_partitions: int):
    """Build the same 600 customers for any partition count. The churn label is determined by recency alone."""
    return spark.range(600, numPartitions=num_partitions).selectExpr(
        "id AS customer_id",
        *(f"id % 100 AS {name}" for name in churn.NUMERIC_FEATURES),
        f"'Spain' AS {churn.COUNTRY_FEATURE}",
        f"int(id % 100 > 90) AS {churn.LABEL_COLUMN}",
        f"'{splits.TRAIN}' AS {splits.SPLIT}",
    )
