"""Tests for the dashboards with non-default filters and parameters."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from tests.helpers import collect_by_key, save_dataframe
from tillsight.dashboards import garden, houses
from tillsight.dashboards.houses import CalendarCell, HouseFilters
from tillsight.jobs.dashboards import refresh_garden_dashboard, refresh_house_dashboard
from tillsight.operators.frames import create_literal_frame
from tillsight.sources.inputs import get_table_path
from tillsight.sources.versions import require_current_version


@pytest.fixture
def house_sales(spark):
    """One sale per day in July and August 2014; houses sold on the 10th are below the default minimum living area."""
    return spark.range(62).selectExpr(
        "date_add(DATE '2014-07-01', int(id)) AS sale_date",
        "day(sale_date) AS price",
        "if(day(sale_date) = 10, 100, 1000) AS sqft_living",
        "if(id = 0, 4, 1) AS bedrooms",
        "1.0D AS bathrooms",
        "1000 AS sqft_lot",
        "DATE '2000-01-01' AS yr_built",
        "'Fair' AS view_rating",
        "'Good' AS condition_rating",
        "501 AS zipcode",
    )


@pytest.mark.parametrize(
    ("selection", "days"),
    [
        ([], 30),
        ([CalendarCell(day_no=3), CalendarCell(day_no=3)], 1),
        ([CalendarCell(week_no=27)], 5),
        ([CalendarCell(weekday_no=1)], 4),
        ([CalendarCell(week_no=28, weekday_no=1), CalendarCell(day_no=31)], 2),
    ],
)
def test_calendar_selection_filters_rating_grid(house_sales, selection, days):
    assert (
        houses.rating_grid(house_sales, HouseFilters(selection=selection))
        .first()
        .houses
        == days
    )


def test_calendar_ignores_selection_and_zipcode_sheet_ignores_area_filters(house_sales):
    sheets = houses.sheets(
        house_sales,
        HouseFilters(selection=[CalendarCell(day_no=day) for day in (1, 2, 10)]),
    )
    assert sheets["calendar"].count() == 30
    assert collect_by_key(sheets["zipcode"], "label", "houses") == {"00501": 3}
    assert collect_by_key(sheets["bedrooms"], "label", "houses") == {
        "0": 1,
        "1": 0,
        "2": 0,
        "3": 1,
    }


def test_heat_map_columns_follow_condition_order(house_sales):
    heat_map = houses.rating_heat_map(
        houses.rating_grid(house_sales, HouseFilters(living_area=(0, 9999)))
    )
    assert heat_map.columns[2:] == list(houses.CONDITION_ORDER)
    assert heat_map.collect() == [(4, "Fair", None, None, None, 16.0, None)]


def test_heat_map_appends_unknown_conditions(house_sales):
    rating = expr(
        "CASE price WHEN 1 THEN 'Not inspected' WHEN 31 THEN 'good' ELSE 'Good' END"
    )
    grid = houses.rating_grid(
        house_sales.withColumn("condition_rating", rating),
        HouseFilters(living_area=(0, 9999)),
    )
    heat_map = houses.rating_heat_map(grid)
    assert heat_map.columns[-4:] == ["Good", "Very Good", "Not inspected", "good'"]
    assert heat_map.first()[-4:] == (16, None, 1, 31)


def test_refresh_replaces_previous_month(spark, house_sales, tmp_path):
    source = save_dataframe(house_sales, tmp_path / "houses.parquet")
    output = str(tmp_path / "sheets")
    refresh_house_dashboard(spark, source, output)
    refresh_house_dashboard(
        spark, source, output, month=date(2014, 8, 20), living_area=(0, 500)
    )
    assert collect_by_key(
        require_current_version(spark, output).read("calendar"), "label", "houses"
    ) == {"2014-08-10": 1}


@pytest.fixture
def garden_sales(spark):
    rows = [
        (datetime(2023, 2, 28, 23), 1, 1, 10, 4),
        (datetime(2023, 3, 1), 1, 1, 99, 0),
        (datetime(2024, 2, 29), 2, 5, 20, None),
    ]
    schema = "date_time timestamp_ntz, account_id int, quantity int, sales_usd int, cogs_usd int"
    return create_literal_frame(spark, rows, schema)


def test_prior_ytd_for_leap_day_ends_on_february_28(garden_sales):
    flags = collect_by_key(
        garden.date_dimension(garden_sales), "calendar_date", "in_past"
    )
    assert (
        len(flags) == 731 and flags[date(2023, 2, 28)] and not flags[date(2023, 3, 1)]
    )
    assert (
        collect_by_key(
            garden.headline_figures(garden_sales), ["year", "metric"], "pytd"
        )[2024, "sales"]
        == 10
    )


def test_country_ranking_supports_worst_first_and_rejects_unknown_metric(
    spark, garden_sales
):
    accounts = create_literal_frame(
        spark, [(1, "Gone"), (2, "New")], "account_id int, country string"
    )
    worst_first = garden.country_ranking(
        garden_sales, accounts, 2024, "gross_profit", best=False
    )
    assert worst_first.collect() == [
        (1, "Gone", 0, 6, -6, -100, "Decrease"),
        (2, "New", 20, 0, 20, None, "Increase"),
    ]
    with pytest.raises(ValueError, match="metric"):
        garden.country_ranking(garden_sales, accounts, 2024, "margin")


def test_garden_dashboard_totals_reconcile_across_visuals(spark, small_data, tmp_path):
    table_paths = (
        get_table_path(small_data, table)
        for table in ("garden_sales", "garden_accounts")
    )
    version = refresh_garden_dashboard(
        spark, *table_paths, str(tmp_path), 2024, "gross_profit"
    )
    (headline,) = version.read("headline").collect()
    level_totals = version.read("waterfall").groupBy("drill_level").sum("change")
    assert {change for _, change in level_totals.collect()} == {headline.change}
    assert (
        sum(row.prior_value for row in version.read("product_types").collect())
        == headline.pytd
        != 0
    )
