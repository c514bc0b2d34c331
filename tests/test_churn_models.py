"""Tests for churn classifiers: input data, an exact NumPy reference solution and held-out accuracy."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.helpers import collect_by_key
from tillsight.models import splits
from tillsight.retail import churn


def held_out(scores: pd.DataFrame) -> pd.DataFrame:
    return scores[scores.split == splits.TEST]


def test_stratified_split_is_exact_regardless_of_partitioning(spark, many_partitions):
    input_df = spark.range(1001).selectExpr(
        "id", "CASE WHEN id = 0 THEN 2 ELSE int(id % 10 = 0) END AS y"
    )
    split_df, repartitioned_df = (
        splits.with_stratified_split(df, "id", "y")
        for df in (input_df, input_df.repartition(3))
    )
    assert collect_by_key(
        splits.get_test_rows(split_df).groupBy("y").count(), "y", "count"
    ) == {0: 270, 1: 30}
    assert collect_by_key(split_df, "id", "split") == collect_by_key(
        repartitioned_df, "id", "split"
    )
    assert collect_by_key(split_df, "id", "split") != collect_by_key(
        splits.with_stratified_split(input_df, "id", "y", seed=1), "id", "split"
    )
