"""Tests for edge cases in descriptive statistics and missing-value profiling."""

import math

import pandas as pd
import pytest

from tests.helpers import collect_by_key
from tillsight.operators import profiling
from tillsight.operators.frames import create_literal_frame, combine_summaries
from tillsight.plans.profiling import queries
from tillsight.sources.inputs import get_table_path


def test_std_dev_is_stable_with_large_offset_and_ignores_nan(spark):
    df = create_literal_frame(
        spark, ([1e12 + delta] for delta in (0, 1, 2, math.nan)), "x double"
    )
    stats = profiling.describe_numeric_columns(df, ["x"]).first()
    assert (stats.value_count, stats.mean, stats.std_dev) == (3, 1e12 + 1, 1.0)


def test_correlation_with_a_constant_is_null(spark):
    df = create_literal_frame(
        spark, [(1, 0.1, 9), (2, 0.1, 7), (3, 0.1, 5)], "up int, flat double, down int"
    )
    matrix = profiling.correlation_matrix(df, df.columns)
    correlations = collect_by_key(matrix, ["measure_a", "measure_b"], "correlation")
    assert correlations["up", "down"] == correlations["down", "up"] == pytest.approx(-1)
    assert correlations["up", "flat"] is None and correlations["flat", "flat"] is None


def test_nan_is_missing_but_empty_string_is_not(spark):
    df = create_literal_frame(
        spark,
        [(1, "", 1.0), (2, None, 1.0), (3, "a", math.nan)],
        "id int, s string, x double",
    )
    assert collect_by_key(
        profiling.missing_values(df), "column_name", "null_count"
    ) == {"id": 0, "s": 1, "x": 1}
    assert {row.id for row in profiling.find_incomplete_rows(df).collect()} == {2, 3}


def test_combine_summaries_returns_one_row_when_one_input_is_empty(spark):
    merged = combine_summaries(
        create_literal_frame(spark, [[1]], "a int"),
        create_literal_frame(spark, [], "b string"),
    )
    assert merged.collect() == [(1, None)]


def test_null_profile_covers_every_column_of_every_input(spark, any_data):
    expected = {}
    for table in queries.PROFILED_TABLES:
        pdf = pd.read_parquet(get_table_path(any_data, table))
        expected |= {
            (table, column): null_count
            for column, null_count in pdf.isna().sum().items()
        }
    assert (
        collect_by_key(
            queries.null_profile(spark, any_data),
            ["table_name", "column_name"],
            "null_count",
        )
        == expected
    )
