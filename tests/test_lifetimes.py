"""Tests for the probabilistic CLV model, using customers simulated from known parameters and a holdout period."""

from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest

from tests.helpers import save_dataframe, make_stored_lines
from tillsight.jobs.customers import forecast_lifetime_value
from tillsight.models import lifetimes, likelihood
from tillsight.models.lifetimes import LifetimeModel
from tillsight.models.purchase_outlook import expected_purchases
from tillsight.plans.customers.queries import (
    clv_model_backtest,
    clv_probabilistic_model,
)

TRUE_MODEL = LifetimeModel(r=1.5, alpha=90.0, a=0.8, b=3.0, p=4.0, q=5.0, v=60.0)


@pytest.fixture(scope="module")
def simulated() -> pd.DataFrame:
    """Simulated purchase summaries, with each customer's actual purchases and discounted value over the next year."""
    rng, customers = np.random.default_rng(4), []
    for _ in range(20_000):
        purchase_rate = rng.gamma(TRUE_MODEL.r, 1 / TRUE_MODEL.alpha)
        tenure = int(rng.integers(200, 700))
        lifetime_repeats = min(
            rng.geometric(max(rng.beta(TRUE_MODEL.a, TRUE_MODEL.b), 1e-9)), 1000
        )
        times = np.cumsum(rng.exponential(1 / purchase_rate, lifetime_repeats))
        past = times[times <= tenure]
        future = times[(times > tenure) & (times <= tenure + 360)] - tenure
        spend_gamma_rate = rng.gamma(TRUE_MODEL.q, 1 / TRUE_MODEL.v)
        customers.append(
            {
                "repeat_purchases": len(past),
                "active_days": round(past.max(initial=0)),
                "observed_days": tenure,
                "revenue": rng.gamma(
                    TRUE_MODEL.p * (len(past) + 1), 1 / spend_gamma_rate
                ),
                "later_purchases": len(future),
                "later_value": TRUE_MODEL.p
                / spend_gamma_rate
                * (1.01 ** -np.ceil(future / 30)).sum(),
            }
        )
    return pd.DataFrame(customers)


def test_fit_recovers_true_parameters(spark, simulated):
    *parameters, converged, at_limit = astuple(
        LifetimeModel.fit(spark.createDataFrame(simulated))
    )
    assert (
        parameters == pytest.approx(astuple(TRUE_MODEL)[:-2], rel=0.15)
        and converged
        and not at_limit
    )


def test_forecast_matches_simulated_outcomes(spark, simulated):
    forecast = TRUE_MODEL.forecast(spark.createDataFrame(simulated)).toPandas()
    totals = forecast.groupby(forecast.probability_active > 0.7).sum()
    assert list(totals.expected_purchases) == pytest.approx(
        list(totals.later_purchases), rel=0.05
    )
    assert list(totals.predicted_clv) == pytest.approx(
        list(totals.later_value), rel=0.05
    )


def test_expected_purchases_at_extreme_churn_probabilities():
    shape = np.array([0.01, 2.0, 5000.0])
    rate = np.array([5.0, 100.0, 700.0])
    no_churn = expected_purchases(shape, rate, 1e-12, np.ones(3), 360)
    assert no_churn == pytest.approx(shape / rate * 360)
    immediate_churn = expected_purchases(shape, rate, 1e12, np.ones(3), 360)
    assert immediate_churn == pytest.approx(1 - (rate / (rate + 360)) ** shape)


def test_every_customer_gets_a_finite_forecast(spark, any_data):
    forecast = clv_probabilistic_model(spark, any_data).toPandas()
    assert (
        len(forecast)
        == pd.read_parquet(
            f"{any_data}/retail_transactions.parquet"
        ).customer_id.nunique()
    )
    assert (
        forecast.probability_active.between(0, 1).all()
        and forecast.predicted_clv.between(0, 1e9).all()
    )


def test_predicted_clv_is_near_zero_without_repeat_purchases(spark):
    lines = make_stored_lines(
        spark,
        (
            {"customer_id": key, "invoice_date": f"200{key}-01-01 10:00"}
            for key in range(9)
        ),
    )
    summary = lifetimes.summarise_purchases(lines)
    assert (
        LifetimeModel.fit(summary)
        .forecast(summary)
        .toPandas()
        .predicted_clv.between(0, 0.01)
        .all()
    )


def test_backtest_is_within_tolerance_and_beats_constant_rate_baseline(
    spark, medium_data
):
    totals = clv_model_backtest(spark, medium_data).toPandas().sum()
    assert totals.predicted_purchases == pytest.approx(totals.actual_purchases, rel=0.3)
    assert totals.predicted_revenue == pytest.approx(totals.actual_revenue, rel=0.3)
    assert totals.model_error < totals.steady_error


def test_forecast_records_parameters_at_bounds_and_publishes_only_if_converged(
    spark, tmp_path, monkeypatch
):
    rows = (
        {"customer_id": key, "invoice_date": f"200{key}-01-01 10:00"}
        for key in range(9)
    )
    source = save_dataframe(make_stored_lines(spark, rows), tmp_path / "lines.parquet")
    monkeypatch.setattr(likelihood, "_FARTHEST_FROM_START", 1.0)
    fit_metadata = forecast_lifetime_value(
        spark, source, str(tmp_path / "bounded")
    ).notes["parameters"]
    assert fit_metadata["settled"] and "alpha" in fit_metadata["at_limit"]

    monkeypatch.setattr(likelihood, "MAX_PASSES", 1)
    with pytest.raises(likelihood.ConvergenceError):
        forecast_lifetime_value(spark, source, str(tmp_path / "unsettled"))
    assert not (tmp_path / "unsettled").exists()
