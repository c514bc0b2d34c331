"""Tests for RFM scores, segments, lifetime value and period metrics, using cases that can be verified by hand."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import pandas as pd
import pytest

from tests.helpers import collect_by_key, save_dataframe, make_stored_lines
from tillsight.jobs import customers as jobs
from tillsight.operators.frames import create_literal_frame
from tillsight.retail import churn, customers, lifetime_value, periods, rfm
from tillsight.retail.rollups import purchase_history

END_DATE = datetime(2011, 12, 20, 12)


def before_end(days: int, hours: int = 0) -> str:
    return (END_DATE - timedelta(days=days, hours=hours)).isoformat()


def test_order_value_and_interval_differ_between_profile_summary_and_features(spark):
    orders = [("a", 10, 30), ("a", 20, 30), ("b", 30, 10), ("c", 60, 0)]
    lines = make_stored_lines(
        spark,
        (
            {
                "invoice_no": invoice_no,
                "unit_price": price,
                "invoice_date": before_end(days),
            }
            for invoice_no, price, days in orders
        ),
    )
    metrics = ("avg_order_value", "avg_days_between_orders")
    assert customers.profiles(lines).select(*metrics).first() == (40, 10)
    assert churn.features(lines).select(*metrics).first() == (30, 15)
    assert customers.summary(lines).first().avg_order_value == 30


def test_revenue_sum_is_exact_regardless_of_partitioning(spark):
    lines = make_stored_lines(spark, [{"unit_price": "0.10"}] * 10)
    assert {
        customers.dimension(lines.repartition(num_partitions)).first().total_revenue
        for num_partitions in (1, 7)
    } == {1}


def test_recency_reference_date_defaults_to_day_after_last_purchase(spark):
    history = purchase_history(
        make_stored_lines(spark, [{"invoice_date": before_end(0)}])
    )
    assert rfm.with_metrics(history).first().recency == 1
    assert rfm.with_metrics(history, date(2011, 12, 31)).first().recency == 10


@pytest.mark.parametrize(
    ("size", "quantiles"), [(2, 5), (7, 5), (11, 5), (23, 4), (38, 10)]
)
def test_scores_match_pandas_quantile_bins(spark, many_partitions, size, quantiles):
    metrics = pd.DataFrame({"customer_id": range(size), "frequency": 1})
    metrics["recency"], metrics["monetary"] = (
        metrics.customer_id**2,
        metrics.customer_id * 7 % 5,
    )
    scored = (
        rfm.with_scores(spark.createDataFrame(metrics), quantiles)
        .orderBy("customer_id")
        .toPandas()
    )

    def assign_bins(values: pd.Series) -> pd.Series:
        return pd.qcut(values, quantiles, labels=False)

    assert list(scored.r_score) == list(quantiles - assign_bins(metrics.recency))
    assert list(scored.f_score) == list(
        1 + assign_bins(metrics.frequency.rank(method="first"))
    )
    assert list(scored.m_score) == list(
        1 + assign_bins(metrics.monetary.rank(method="first"))
    )


def test_scores_single_customer(spark):
    assert (
        rfm.segment_customers(purchase_history(make_stored_lines(spark, [{}])))
        .first()
        .rfm_score
        == "511"
    )


def test_segments_of_all_score_combinations(spark):
    scores = create_literal_frame(
        spark, product(range(1, 6), repeat=3), "r_score int, f_score int, m_score int"
    )

    def count_by_segment(segments) -> Counter:
        return Counter(
            row.segment for row in rfm.with_segment(scores, segments).collect()
        )

    assert count_by_segment(rfm.SEGMENTS) == {
        "Champions": 8,
        "Loyal Customers": 22,
        "Potential Loyalists": 20,
        "Recent Customers": 10,
        "Promising": 8,
        "Need Attention": 32,
        "About to Sleep": 20,
        "Hibernating": 2,
        "Lost": 3,
    }
    assert (
        count_by_segment({"At Risk": rfm.SEGMENTS["At Risk"], **rfm.SEGMENTS})[
            "At Risk"
        ]
        == 8
    )


def test_lifetime_value_projection(spark):
    lines = make_stored_lines(
        spark,
        [
            {
                "customer_id": 1,
                "invoice_no": "a",
                "unit_price": 10,
                "invoice_date": before_end(90),
            },
            {
                "customer_id": 1,
                "invoice_no": "b",
                "unit_price": 30,
                "invoice_date": before_end(80),
            },
            {
                "customer_id": 2,
                "invoice_no": "c",
                "invoice_date": before_end(0, hours=5),
            },
            {"customer_id": 2, "invoice_no": "d", "invoice_date": before_end(0)},
            {"customer_id": 3, "invoice_no": "e"},
        ],
    )
    history = purchase_history(lines)
    clv_by_customer = collect_by_key(
        lifetime_value.projected(history), "customer_id", "predicted_clv"
    )
    assert clv_by_customer == pytest.approx({1: 4 * 20 * 0.93792312, 2: 0})

    repeat_buyers = lifetime_value.repeat_buyers(history, END_DATE + timedelta(days=90))
    undiscounted = lifetime_value.with_projection(
        repeat_buyers, months=6, discount_rate=0
    )
    assert collect_by_key(
        undiscounted, "customer_id", "predicted_clv"
    ) == pytest.approx({1: 20, 2: 2})


def test_empty_win_back_list_is_omitted_without_leaving_stale_output(spark, tmp_path):
    def make_order(customer_id: int, invoice_no: int) -> dict:
        is_lapsed_big_spender = customer_id == 9
        invoice_date, price = (
            (before_end(400), 100)
            if is_lapsed_big_spender
            else (before_end(customer_id), 1)
        )
        return {
            "customer_id": customer_id,
            "invoice_no": str(invoice_no),
            "invoice_date": invoice_date,
            "unit_price": price,
        }

    output = str(tmp_path / "reports")
    lines = make_stored_lines(
        spark,
        (
            make_order(customer_id, invoice_no)
            for customer_id in range(10)
            for invoice_no in range(2)
        ),
    )
    first_run = jobs.export_value_reports(
        spark, save_dataframe(lines, tmp_path / "all.parquet"), output
    )
    assert collect_by_key(first_run.read(jobs.WIN_BACK), "customer_id", "top_rank") == {
        9: 1
    }

    totals = jobs.export_win_back_list(
        spark, str(tmp_path / "all.parquet"), output
    ).read(f"{jobs.WIN_BACK}_totals")
    assert totals.select("customers", "customer_pct", "revenue").first() == (1, 10, 200)

    rerun = jobs.export_value_reports(
        spark,
        save_dataframe(lines.where("customer_id < 9"), tmp_path / "few.parquet"),
        output,
    )
    assert set(rerun.tables) == {
        jobs.CUSTOMER_VALUE,
        jobs.SEGMENT_SUMMARY,
        jobs.HIGH_VALUE,
    }


def test_february_to_march_is_zero_30_day_periods_but_one_calendar_month(spark):
    lines = make_stored_lines(
        spark,
        [{"invoice_date": "2011-03-31 10:00"}, {"invoice_date": "2011-02-01 10:00"}],
    )
    assert collect_by_key(
        periods.cohort_counts(lines), "cohort_index", "customers"
    ) == {0: 1}
    assert periods.cohort_matrix(
        periods.cohort_counts(lines, calendar_months=True)
    ).collect() == [("2011-02", 1, 1)]


def test_growth_skips_missing_months_and_is_null_for_zero_baseline(spark):
    monthly = create_literal_frame(
        spark,
        [("2011-01", 0), ("2011-02", 100), ("2011-05", 150)],
        "month string, orders int",
    )
    growth = collect_by_key(
        periods.with_growth(monthly, "orders"), "month", "mom_growth"
    )
    assert growth == {"2011-01": None, "2011-02": None, "2011-05": 50}
