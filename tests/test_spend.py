"""Tests for the spend regression and its diagnostics, checked against NumPy."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.helpers import collect_by_key, save_dataframe
from tillsight.jobs import spend as jobs
from tillsight.models import member_spend, splits
from tillsight.models.regression import LinearModel
from tillsight.plans.spend import queries
from tillsight.schemas import SPEND_HEADERS
from tillsight.sources.inputs import read_member_spend, get_table_path


def build_design_matrix(members: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [members[list(member_spend.USAGE_MEASURES)], np.ones(len(members))]
    )


def fit_least_squares(members: pd.DataFrame) -> np.ndarray:
    """Return the slopes and intercept. The target is centred first to avoid precision loss from a large offset."""
    y_mean = members.yearly_amount_spent.mean()
    return np.linalg.lstsq(
        build_design_matrix(members), members.yearly_amount_spent - y_mean
    )[0] + [0, 0, 0, 0, y_mean]


@pytest.fixture(params=["medium_data", "edge_data"])
def data(request, many_partitions) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def members(data) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(get_table_path(data, queries.TABLE))
        .set_index("row_seq")
        .sort_index()
    )
    return pdf[np.isfinite(pdf).all(axis="columns")]


@pytest.fixture
def residuals(members) -> np.ndarray:
    return np.sort(
        members.yearly_amount_spent
        - build_design_matrix(members) @ fit_least_squares(members)
    )


def test_fit_matches_least_squares_on_training_split(spark, data, members):
    result = (
        queries.spend_regression(spark, data)
        .toPandas()
        .set_index("row_seq")
        .sort_index()
    )
    assert list(result.index) == list(members.index)
    is_test = result.split == splits.TEST
    assert is_test.sum() == pytest.approx(
        0.3 * len(members), abs=2 * math.sqrt(len(members))
    )

    solution = fit_least_squares(members[~is_test])
    np.testing.assert_allclose(
        result.residual,
        members.yearly_amount_spent - build_design_matrix(members) @ solution,
        atol=1e-7,
    )
    coefficients = collect_by_key(
        queries.spend_model_coefficients(spark, data), "feature", "coefficient"
    )
    assert coefficients == pytest.approx(
        dict(zip(member_spend.USAGE_MEASURES, solution))
    )

    metrics = queries.spend_model_errors(spark, data).where("split = 'test'").first()
    errors = result.residual[is_test]
    assert (metrics.mae, metrics.rmse) == pytest.approx(
        (errors.abs().mean(), math.sqrt((errors**2).mean()))
    )


def test_residual_density_matches_gaussian_kde(spark, data, residuals):
    curve = queries.spend_residual_density(spark, data).orderBy("point_no").toPandas()
    grid = np.linspace(residuals[0], residuals[-1], 200)
    bandwidth = residuals.std(ddof=1) * len(residuals) ** -0.2
    kernels = np.exp(-(((grid[:, None] - residuals) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    np.testing.assert_allclose(curve.x_value, grid, atol=1e-7)
    np.testing.assert_allclose(
        curve.density, kernels.mean(axis=1), rtol=1e-6, atol=1e-15
    )


def test_probability_plot(spark, data, residuals):
    plot = queries.spend_residual_qq(spark, data).orderBy("rank_no").toPandas()
    size = len(residuals)
    positions = (np.arange(1, size + 1) - 0.3175) / (size + 0.365)
    positions[[0, -1]] = 1 - 0.5 ** (1 / size), 0.5 ** (1 / size)
    quantiles = [NormalDist().inv_cdf(position) for position in positions]
    assert list(plot.rank_no) == list(range(1, size + 1))
    np.testing.assert_allclose(plot.residual, residuals, atol=1e-7)
    np.testing.assert_allclose(plot.normal_quantile, quantiles, atol=1e-9)
    np.testing.assert_allclose(
        plot.fitted,
        np.polyval(np.polyfit(quantiles, residuals, 1), quantiles),
        atol=1e-7,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.spend_regression,
        queries.spend_residual_density,
        queries.spend_residual_qq,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_fit_handles_constant_and_collinear_features(spark):
    df = spark.range(20).selectExpr(
        "double(id) AS a", "id * 2.0D AS b", "7.0D AS c", "1e9 + 3 * id AS y"
    )
    predictions = LinearModel.fit(df, ["a", "b", "c"], "y").with_predictions(df)
    assert max(abs(row.residual) for row in predictions.collect()) < 1e-6


def test_residual_density_is_empty_for_perfect_fit(spark, tmp_path):
    usage_exprs = (
        f"pmod(hash(id, '{name}'), 1000) / 7 AS {name}"
        for name in member_spend.USAGE_MEASURES
    )
    df = spark.range(50).selectExpr(
        "id AS row_seq", *usage_exprs, "time_on_app / 3 + 0.1 AS yearly_amount_spent"
    )
    version = jobs.export_residual_distribution(
        spark, save_dataframe(df, tmp_path / "m.parquet"), str(tmp_path / "out")
    )
    assert version.read(jobs.DENSITY).isEmpty()


def test_diagnostics_support_held_out_residuals(spark, small_data, tmp_path):
    source = get_table_path(small_data, queries.TABLE)
    held_out_count = splits.get_test_rows(
        queries.spend_regression(spark, small_data)
    ).count()
    bins = (
        jobs.export_residual_distribution(spark, source, str(tmp_path), held_out=True)
        .read("histogram")
        .collect()
    )
    assert len(bins) == 20 and sum(row.value_count for row in bins) == held_out_count
    plot = jobs.export_probability_plot(
        spark, source, str(tmp_path), held_out=True
    ).read(jobs.PROBABILITY_PLOT)
    assert plot.count() == held_out_count


@pytest.mark.parametrize("infer_types", [False, True])
def test_csv_and_parquet_inputs_produce_same_fit(
    spark, small_data, tmp_path, infer_types
):
    pdf = (
        pd.read_parquet(get_table_path(small_data, queries.TABLE))
        .sort_values("row_seq")
        .drop(columns="row_seq")
    )
    pdf.insert(0, "Address", "two\nlines")
    pdf.rename(columns={name: header for header, name in SPEND_HEADERS.items()}).to_csv(
        tmp_path / "members.csv"
    )
    version = jobs.fit_spend_model(
        spark, str(tmp_path / "members.csv"), str(tmp_path / "out"), infer_types
    )
    expected = collect_by_key(
        queries.spend_model_coefficients(spark, small_data), "feature", "coefficient"
    )
    assert collect_by_key(
        version.read("coefficients"), "feature", "coefficient"
    ) == pytest.approx(expected)
    assert collect_by_key(
        version.read("statistics"), "measure", "p50"
    ) == pytest.approx(dict(pdf.median(numeric_only=True)))


def test_csv_input_preserves_existing_row_seq(spark, tmp_path):
    (tmp_path / "members.csv").write_text(
        ",".join(["row_seq", *member_spend.MEASURES]) + "\n7,1,2,,many,5.5"
    )
    assert read_member_spend(spark, str(tmp_path / "members.csv")).collect() == [
        (7, 1.0, 2.0, None, None, 5.5)
    ]
