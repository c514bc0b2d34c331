"""Tests for ranks, running totals and quantiles across range partitions, checked against sorting in Python."""

import math
import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from tests.helpers import collect_by_key
from tillsight.operators import ordering, ranking, selection
from tillsight.operators.frames import create_literal_frame
from tillsight.operators.quantiles import exact_quantiles

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple[int, int]]:
    """Skewed (id, value) pairs, about a third of which share the same value."""
    rng = random.Random(1)
    return [
        (key, rng.choice([5, rng.randrange(-20, 20), rng.randrange(1000)]))
        for key in range(501)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return create_literal_frame(spark, skewed_rows, "id int, x int").repartition(5)


@pytest.fixture(
    params=[selection.ROWS_PER_TASK, 0], ids=["bands fit a task", "bands are cut again"]
)
def any_band_size(request, monkeypatch):
    monkeypatch.setattr(selection, "ROWS_PER_TASK", request.param)


def test_global_rank(skewed, skewed_rows):
    ranked = ordering.with_global_rank(skewed, [desc("x"), "id"])
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row[1], row[0]))
    assert collect_by_key(ranked, "id", "rank_no") == {
        key: rank for rank, (key, _) in enumerate(sorted_rows, start=1)
    }
    assert set(collect_by_key(ranked, "id", "rank_count").values()) == {501}


def test_running_totals(skewed, skewed_rows):
    totals = ordering.with_running_totals(skewed, ["id"], ["x"])
    expected = list(accumulate(value for _, value in skewed_rows))
    assert collect_by_key(totals, "id", "running_x") == dict(enumerate(expected))
    assert set(collect_by_key(totals, "id", "total_x").values()) == {expected[-1]}


def test_row_sequence_orders_by_partition_then_position(spark):
    df = create_literal_frame(
        spark,
        [("b", 8), ("a", 101), ("b", 7), ("c", 0), ("a", 100)],
        "part string, at int",
    )
    numbered = collect_by_key(
        ordering.with_row_sequence(df, ["part"], "at"), "row_seq", "at"
    )
    assert numbered == {1: 100, 2: 101, 3: 7, 4: 8, 5: 0}


def test_select_rows_at_ranks_honours_weights_and_ignores_out_of_range_ranks(
    spark, any_band_size
):
    rows = [("a", 10, 1), ("a", 20, 5), ("a", 30, 1), ("b", 7, 2)]
    weighted_df = create_literal_frame(
        spark, rows, "series string, value int, weight int"
    )
    selected = selection.select_rows_at_ranks(
        weighted_df, ["value"], lambda size: [0, 1, 2, 6, size, size + 1]
    )
    values = {
        name: {rank: row.value for rank, row in ranked.at.items()}
        for name, ranked in selected.items()
    }
    assert values == {"a": {1: 10, 2: 20, 6: 20, 7: 30}, "b": {1: 7, 2: 7}}


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.one_of(st.just(1.5), st.floats(-1e6, 1e6, width=32)), min_size=1, max_size=80
    )
)
def test_exact_quantiles_match_numpy(spark, any_band_size, values):
    probabilities = [0, 0.2, 0.5, 0.95, 1]
    df = create_literal_frame(
        spark, ([value] for value in [*values, None, math.nan]), "x double"
    )
    quantiles = [
        float(quantile) for quantile in exact_quantiles(df, col("x"), probabilities)
    ]
    assert quantiles == pytest.approx(np.quantile(values, probabilities), abs=1e-6)


def test_quantiles_are_exact_for_integers_beyond_double_precision(spark, any_band_size):
    quantiles = exact_quantiles(
        spark.range(2**62, 2**62 + 101), col("id"), [0.1, 0.5, 0.99]
    )
    assert [quantile.exact - 2**62 for quantile in quantiles] == [10, 50, 99]


def test_quantiles_handle_signed_zeros_and_near_zero_values(spark, any_band_size):
    df = create_literal_frame(
        spark, ([value] for value in (1e-9, -0.0, -2e-9, 0.0, -1e-9)), "x double"
    )
    assert [
        float(quantile) for quantile in exact_quantiles(df, col("x"), [0.25, 0.5, 1])
    ] == [-1e-9, 0, 1e-9]


def test_quantiles_are_exact_for_decimals(spark):
    df = create_literal_frame(
        spark, [[Decimal("0.10")], [Decimal("0.21")]], "x decimal(12,2)"
    )
    (quartile,) = exact_quantiles(df, col("x"), [0.25])
    assert quartile.exact == Fraction("0.1275")


def test_quantiles_are_empty_for_all_null_column(spark):
    assert (
        exact_quantiles(create_literal_frame(spark, [[None]], "x int"), col("x"), [0.5])
        == []
    )


@pytest.mark.parametrize("fraction", [0.001, 0.2, 0.6, 1])
def test_top_fraction_selects_exact_row_count_with_ties(
    skewed, skewed_rows, any_band_size, fraction
):
    top_df = skewed.filter(ranking.in_top_fraction(skewed, "x", "id", fraction))
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row[1], row[0]))
    assert collect_by_key(top_df, "id", "x") == dict(sorted_rows[: int(501 * fraction)])


def test_rare_categories_collapse_with_ties_broken_alphabetically(spark):
    df = create_literal_frame(
        spark,
        ([name] for name in ["c", "c", "b", "a", None, None, None]),
        "name string",
    )
    top_categories = ranking.most_frequent(df, "name", 2)
    collapsed = df.groupBy(
        ranking.collapse_rare(col("name"), top_categories).alias("name")
    ).count()
    assert collect_by_key(collapsed, "name", "count") == {"c": 2, "a": 1, "Other": 4}
