"""Tests for reports against hand-calculated results on small inputs, covering ties, nulls and boundary values."""

import math

import pytest

from tests.helpers import collect_by_key, make_stored_lines
from tillsight.dashboards import emissions, hospital, music
from tillsight.models.regression import fit_trend_line
from tillsight.operators.frames import cast_decimals_to_double, create_literal_frame
from tillsight.retail import customers, periods
from tillsight.shop.reports import aggregate_sales_by_dimension

LONG_NAME = "A MUG WITH A DESCRIPTION OF OVER FORTY CHARACTERS"

# 3 January and 7 March 2011 were Mondays, and 1 February a Tuesday.
LINES = [
    ("1", 1, "Avalon", "A", LONG_NAME, 2, 10, "2011-01-03 09:00"),
    ("1", 1, "Avalon", "B", "BOWL", 1, 10, "2011-01-03 09:01"),
    ("2", 1, "Borea", "A", None, 4, 10, "2011-02-01 15:00"),
    ("3", 2, "Borea", "B", "BOWL", 5, 2, "2011-02-01 15:30"),
    ("4", 3, "Avalon", "A", LONG_NAME, 1, 20, "2011-03-07 08:59"),
]


@pytest.fixture
def lines(spark):
    columns = "invoice_no customer_id country stock_code description quantity unit_price invoice_date".split()
    return make_stored_lines(spark, (dict(zip(columns, line)) for line in LINES))


def collect_by_keys(df, *keys: str) -> dict:
    rows = cast_decimals_to_double(df).select(*keys, *df.drop(*keys).columns).collect()
    return {row[: len(keys)]: row[len(keys) :] for row in rows}


def test_weekday_hour_metrics(lines):
    metrics = collect_by_keys(periods.weekday_hour_metrics(lines), "dimension", "slot")
    assert len(metrics) == 10 and metrics["weekday", 7] == (
        "Sunday",
        None,
        None,
        False,
        False,
    )
    assert metrics["weekday", 1] == ("Monday", 50, 2, True, True)
    assert metrics["weekday", 2] == ("Tuesday", 50, 2, False, False)
    assert (metrics["hour", 8], metrics["hour", 15]) == (
        ("08:00", 20, 1, False, True),
        ("15:00", 50, 2, True, False),
    )


def test_simple_segments_and_buyer_groups_at_their_thresholds(spark):
    rows = [
        (1, 10, 1000.0),
        (2, 10, 999.0),
        (3, 5, 500.0),
        (4, 4, 1000.0),
        (5, 2, 1.0),
        (6, 1, 500.0),
    ]
    summary = create_literal_frame(
        spark, rows, "customer_id long, num_orders long, total_revenue double"
    )
    segments = collect_by_key(
        customers.with_simple_segment(summary), "customer_id", "segment"
    )
    assert segments == {
        1: "VIP",
        2: "Loyal",
        3: "Loyal",
        4: "Regular",
        5: "Occasional",
        6: "One-Time",
    }
    buyer_mix = customers.buyer_mix(summary.toDF("customer_id", "orders", "revenue"))
    group_totals = {
        row.buyer_group: (row.customers, row.revenue) for row in buyer_mix.collect()
    }
    assert group_totals == {
        "one_time": (1, 500),
        "repeat": (5, 3500),
        "loyal": (3, 2499),
        "top_fifth": (1, 1000),
    }


def test_music_store_report(spark):
    rows = [
        (1, "Ash", "X", "Jazz", 3, 2),
        (2, "Ash", "Y", "Rock", 2, 2),
        (1, None, "X", "Jazz", -1, 2),
    ]
    schema = "customer_id long, city string, country string, genre string, quantity int, unit_price int"
    report = collect_by_keys(
        music.store_report(create_literal_frame(spark, rows, schema)),
        "dimension",
        "label",
    )
    assert len(report) == 7 and report["all", "all"] == (8, 4, 2, 2, 4, 1, 1)
    assert (report["genre", "Jazz"], report["genre", "Rock"]) == (
        (4, 2, 1, 2, 4, 1, 1),
        (4, 2, 1, 2, 4, 2, 2),
    )
    assert report["city", "Ash (X)"] == (6, 3, 1, 2, 6, 1, 2)


def test_hospital_wait_and_satisfaction_reports(spark):
    rows = [
        (1, "Eye", "F", 17, 30, 90, 8),
        (1, "Eye", "M", 18, 31, None, 4),
        (2, None, "X", 65, None, 30, 8),
    ]
    schema = "patient_id long, department string, gender string, age int, wait_minutes int, surgery_minutes int"
    visits = create_literal_frame(
        spark,
        [*rows, (3, "Ear", None, -1, 29, None, None)],
        f"{schema}, satisfaction int",
    )
    waits = collect_by_keys(hospital.wait_report(visits), "scope", "label")
    assert waits.pop(("hospital", "all")) == pytest.approx(
        (4, 30, 60, 0.5, 2, 2, 1, 200 / 3)
    )
    assert (
        waits["department", "Ear"] == (1, 29, None, None, 0, 1, 0, 100)
        and len(waits) == 2
    )

    ratings = collect_by_keys(
        hospital.satisfaction_report(visits), "dimension", "label"
    )
    assert {label for dimension, label in ratings if dimension == "age_band"} == {
        "0-17",
        "18-34",
        "65+",
    }
    assert [ratings["gender", gender][-1] for gender in "FXM"] == [1, 1, 3]
    assert ratings["department", "Eye"] == pytest.approx((2, 2, 6, 30.5, -1, 1))
    assert ratings["department", "Ear"] == (1, 0, None, 29, None, None)


def test_emissions_reports(spark):
    population = [
        (country, 2020, "population", size)
        for country, size in zip("ABCD", (5e6, 6e6, 7e6, 8e6))
    ]
    co2 = [
        (country, 2020, "co2_per_capita", amount)
        for country, amount in zip("ABCD", (9.0, 3.0, 3.0, math.nan))
    ]
    co2_history = [
        ("B", year, "co2_per_capita", amount)
        for year, amount in ((1999, 1.0), (2000, None), (2001, 4.0))
    ]
    schema = "country string, report_year int, indicator_name string, amount double"
    indicators = create_literal_frame(spark, population + co2 + co2_history, schema)
    top_emitters = emissions.top_emitters(indicators)
    assert top_emitters.collect() == [
        (1, "B", 3, None, 6e6, None),
        (2, "C", 3, None, 7e6, None),
    ]
    expected_trends = [
        ("B", 2001, 4, 2001, 0, 0),
        ("B", 2020, 3, 2001, -1, -25),
        ("C", 2020, 3, 2020, 0, 0),
    ]
    assert (
        sorted(emissions.per_capita_trends(indicators, top_emitters).collect())
        == expected_trends
    )

    fuels = [(2000, 1.0, 2.0, None, 0.0), (2000, 1.0, math.nan, None, 4.0)]
    schema = "report_year int, coal double, oil double, gas double, cement double"
    totals = collect_by_keys(
        emissions.world_totals(create_literal_frame(spark, fuels, schema)).drop(
            "report_year"
        ),
        "source",
    )
    assert totals == {
        ("cement",): (4, 50, 1),
        ("coal",): (2, 25, 2),
        ("oil",): (2, 25, 3),
        ("gas",): (0, 0, 4),
    }


def test_shop_sales_by_dimension(spark):
    rows = [
        (1, 9, "Ash", "Hose", 0.1, 1),
        (1, 9, "Ash", "Hose", 0.1, 9),
        (2, 9, None, "Hose", 0.4, 1),
    ]
    schema = "month int, hour int, city string, product string, price_each double, quantity_ordered long"
    report = collect_by_keys(
        aggregate_sales_by_dimension(create_literal_frame(spark, rows, schema)),
        "dimension",
        "label",
    )
    assert len(report) == 5 and report["city", "Ash"] == report["month", "1"] == (
        2,
        10,
        0.2,
        1.0,
        0.1,
    )
    assert report["product", "Hose"] == pytest.approx((3, 11, 0.6, 1.4, 0.2))


def test_trend_line(spark):
    points = create_literal_frame(
        spark, [(0, 0), (1, 2), (2, 1), (None, 5), (9, math.nan)], "x double, y double"
    )
    start, middle, _ = (
        fit_trend_line(points, "x", "y", points=3).orderBy("point_no").collect()
    )
    margin = 1.96 * math.sqrt(1.5 / 3)
    assert middle == pytest.approx(
        (1, 1, 1, 1 - margin, 1 + margin, 0.5, 0.5, 0.25), abs=1e-4
    )
    assert start.band_high == pytest.approx(
        0.5 + 1.96 * math.sqrt(1.5 * (1 / 3 + 1 / 2)), abs=1e-4
    )
