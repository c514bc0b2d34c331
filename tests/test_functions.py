"""Tests for column expressions on edge cases where they differ from the equivalent Spark built-ins."""

import math
from datetime import date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, struct

from tests.helpers import evaluate
from tillsight.functions import conditions, dates, distributions, numbers, parsing, text
from tillsight.session import session_settings


def test_elapsed_days_counts_whole_periods_and_rounds_down(spark):
    start = datetime(2011, 1, 1, 23)
    end = datetime(2011, 1, 2, 1)
    almost_a_day_later = datetime(2011, 1, 2, 22, 59, 59, 999999)
    rows = [
        (start, end),
        (end, start),
        (start, almost_a_day_later),
        (start, datetime(2011, 1, 2, 23)),
    ]
    days = dates.elapsed_days(col("a"), col("b"))
    assert evaluate(
        spark, days, "a timestamp_ntz, b timestamp_ntz", [*rows, (None, end)]
    ) == [0, -1, 0, 1, None]


@pytest.mark.parametrize(
    ("grain", "label"),
    [("D", "2011-01-02"), ("W", "2010-12-27/2011-01-02"), ("M", "2011-01")],
)
def test_period_labels(spark, grain, label):
    sunday_night = datetime(2011, 1, 2, 23, 59)
    assert evaluate(
        spark, dates.period_label(col("t"), grain), "t timestamp_ntz", [sunday_night]
    ) == [label]


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        dates.period_start(col("t"), "Q")


def test_calendar_columns_are_null_for_null_timestamp(spark):
    columns = struct(*dates.calendar_columns(col("t")).values())
    rows = evaluate(spark, columns, "t timestamp_ntz", [datetime(2012, 3, 5, 8), None])
    assert list(map(tuple, rows)) == [
        (2012, 3, "2012-03", "Monday"),
        (None, None, None, None),
    ]


def test_calendar_week_starts_on_sunday_and_resets_each_year(spark):
    days = [
        date(2022, 1, 1),
        date(2022, 1, 2),
        date(2023, 1, 1),
        date(2023, 1, 7),
        date(2000, 12, 31),
    ]
    assert evaluate(spark, dates.calendar_week(col("d")), "d date", days) == [
        1,
        2,
        1,
        1,
        54,
    ]


def test_parse_timestamp_preserves_time_in_dst_gap(spark):
    parsed = parsing.parse_timestamp(col("s"), parsing.MONTH_FIRST)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, parsed, "s string", ["3/14/2021 2:30"]) == [
            datetime(2021, 3, 14, 2, 30)
        ]


def test_parse_timestamp_returns_null_for_malformed_input(spark):
    parsed = parsing.parse_timestamp(col("s"), parsing.MONTH_FIRST_SHORT_YEAR)
    malformed = [
        "02/30/21 10:00",
        "01/05/2021 10:00",
        "01/05/21 10:00 pm",
        "01/05/21 10:60",
        "01/05/21 10:00\n",
        "",
    ]
    assert evaluate(spark, parsed, "s string", malformed) == [None] * len(malformed)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing(spark, ansi):
    integers = {
        "17850.0": 17850,
        " -3 ": -3,
        "1.5": None,
        "some": None,
        "9" * 19: None,
        "9007199254740993": 2**53 + 1,
    }
    doubles = {
        "1.5": 1.5,
        "-.5": -0.5,
        "2E-3": 0.002,
        "NaN": None,
        "12d": None,
        "1,5": None,
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, parsing.parse_integer(col("s")), "s string", integers
        ) == [*integers.values()]
        assert evaluate(spark, parsing.parse_double(col("s")), "s string", doubles) == [
            *doubles.values()
        ]


def test_serial_timestamp_rounds_to_nearest_second(spark):
    times = evaluate(
        spark,
        parsing.serial_timestamp(col("x")),
        "x double",
        [41183.288194444445, 0.9999999, 1e300],
    )
    assert times == [datetime(2012, 10, 1, 6, 55), datetime(1899, 12, 31), None]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    padded = ["\u00a0\tA  B\u3000\r\n", " \u2003 ", "\u200bA", None]
    assert evaluate(spark, text.strip(col("s")), "s string", padded) == [
        "A  B",
        "",
        "\u200bA",
        None,
    ]


def test_city_labels(spark):
    # These addresses are synthetic.
    labels = {
        "1 Elm St, Port Ash, OZ 97035": "Port Ash (OZ)",
        "1 Elm St,Port Ash,  ZC 1, rear": "Port Ash (ZC)",
        "1 Elm St, , OZ 1": None,
        "1 Elm St, Port Ash": None,
        "nowhere": None,
    }
    assert evaluate(spark, text.city_label(col("s")), "s string", labels) == [
        *labels.values()
    ]


def test_postcodes_are_zero_padded_and_labels_are_truncated(spark):
    assert evaluate(
        spark, text.format_postcode(col("n")), "n int", [501, 981010, None]
    ) == ["00501", "981010", None]
    assert evaluate(
        spark, text.truncate_label(col("s"), 3), "s string", ["abc", "abcd"]
    ) == ["abc", "abc..."]


def test_safe_divide_returns_default_for_zero_and_null_divisors(spark):
    rows = [(1, 4), (1, 0), (1, None)]
    assert evaluate(spark, numbers.safe_divide("a", "b"), "a int, b int", rows) == [
        0.25,
        None,
        None,
    ]
    assert evaluate(
        spark, numbers.safe_divide("a", "b", default=0), "a int, b int", rows
    ) == [0.25, 0.0, 0.0]


def test_fixed_width_bin_returns_null_for_non_finite_values(spark):
    values = [-0.1, 0.0, 2.5, math.nan, math.inf]
    assert evaluate(
        spark, numbers.fixed_width_bin(col("x"), 2.5), "x double", values
    ) == [-1, 0, 1, None, None]


def test_first_failed_rule_treats_null_as_failure(spark):
    reason = conditions.first_failed_rule(
        {"positive": col("n") > 0, "small": col("n") < 9}
    )
    assert evaluate(spark, reason, "n int", [None, 0, 9, 5]) == [
        "positive",
        "positive",
        "small",
        None,
    ]


def test_normal_quantile_matches_standard_library(spark):
    probabilities = [1e-300, 1e-13, 1e-5, 0.074, 0.076, 0.5, 0.9, 0.99, 1 - 1e-13]
    quantiles = evaluate(
        spark, distributions.normal_quantile(col("p")), "p double", probabilities
    )
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-14
    )


def test_log_gamma_matches_standard_library(spark):
    values = [1e-6, 0.5, 1.0, 2.0, 7.3, 1e3, 1e8]
    actual = evaluate(spark, distributions.log_gamma(col("x")), "x double", values)
    assert actual == pytest.approx(
        [math.lgamma(value) for value in values], rel=1e-12, abs=1e-9
    )
