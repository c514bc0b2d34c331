"""Tests for churn labels, classifier metrics and risk reports, using hard-coded probabilities."""

import random

import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_by_key, evaluate, make_stored_lines
from tillsight.operators.frames import create_literal_frame
from tillsight.retail import churn, risk

LAST_PURCHASES = {1: "2011-12-20 12:00", 2: "2011-09-20 13:00", 3: "2011-09-20 12:00"}


@pytest.fixture
def lines(spark):
    return make_stored_lines(
        spark,
        (
            {"customer_id": key, "invoice_date": last_purchase, "unit_price": 10**key}
            for key, last_purchase in LAST_PURCHASES.items()
        ),
    )


def test_customer_is_not_churned_at_90_days_23_hours(lines):
    assert collect_by_key(
        churn.labels(lines), "days_since_last_purchase", "is_churned"
    ) == {0: 0, 90: 0, 91: 1}


def test_forward_features_use_post_cutoff_data_only_for_label(spark):
    pre_cutoff = [
        {"customer_id": key, "invoice_date": "2011-09-21 12:00"} for key in (1, 2)
    ]
    post_cutoff = [
        {"customer_id": key, "invoice_date": "2011-12-20 12:00", "country": "Late"}
        for key in (1, 3)
    ]
    features = churn.build_forward_labelled_features(
        make_stored_lines(spark, post_cutoff + pre_cutoff)
    )
    assert collect_by_key(features, "customer_id", "is_churned") == {1: 0, 2: 1}
    pre_cutoff_features = churn.features(make_stored_lines(spark, pre_cutoff))
    assert sorted(features.drop("is_churned").collect()) == sorted(
        pre_cutoff_features.drop("is_churned").collect()
    )


def test_risk_band_upper_bounds_are_inclusive(spark):
    bands = evaluate(
        spark, risk.risk_band(col("p")), "p double", [0.0, 0.3, 0.6, 0.8, 1.0, None]
    )
    assert bands == [
        None,
        "Low Risk",
        "Medium Risk",
        "High Risk",
        "Critical Risk",
        None,
    ]
    assert evaluate(
        spark, risk.risk_band(col("p"), include_zero=True), "p double", [0.0]
    ) == ["Low Risk"]


def test_risk_reports_from_external_scores(spark, lines):
    scores = create_literal_frame(
        spark,
        [(1, 0.0), (2, 0.7), (3, 0.9)],
        "customer_id bigint, churn_probability double",
    )
    profiles = risk.build_risk_profiles(churn.build_behaviour_features(lines), scores)
    assert collect_by_key(
        risk.get_high_risk_customers(profiles, marked=1), "customer_id", "top_rank"
    ) == {2: None, 3: 1}
    assert risk.summarise_risk(profiles).first() == pytest.approx(
        (3, 2, 2 / 3, 0, 0, 1, 1, 2, 200 / 3, 1100, 110, 550, 5)
    )

    customer_value = create_literal_frame(
        spark,
        [(1, "Lost", "High Value", 1.0), (2, "Lost", "High Value", 1.0)],
        "customer_id bigint, segment string, value_segment string, predicted_clv double",
    )
    assert risk.by_segment(
        risk.with_customer_value(profiles, customer_value)
    ).collect() == [("Lost", 2, 0.35, 110, 1, 100)]
