"""Default views of the house, garden, music, hospital and emissions dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.dashboards import emissions, garden, hospital, houses, music
from tillsight.dashboards.houses import CalendarCell, HouseFilters
from tillsight.jobs.dashboards import refresh_house_dashboard
from tillsight.operators.frames import (
    cast_decimals_to_double,
    prepend_labels,
    union_by_name,
)
from tillsight.sources.inputs import read_table, get_table_path
from tillsight.sources.scratch import new_scratch_dir

SELECTED_DAYS = (7, 8, 9, 10, 11, 16, 25, 26)
GARDEN_YEAR = 2023


def house_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the house sales dashboard and return the stored data of all seven sheets."""
    outputs = refresh_house_dashboard(
        spark, get_table_path(data_dir, "house_sales"), new_scratch_dir(spark, "sheets")
    )
    return union_by_name(
        prepend_labels(outputs.read(sheet), sheet=sheet) for sheet in houses.SHEETS
    )


def house_calendar_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean house price per calendar cell, for every month available in the month filter."""
    return houses.calendar_grid(
        read_table(spark, data_dir, "house_sales"), HouseFilters(month=None)
    )


def house_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price by view and condition, filtered to the selected calendar days."""
    filters = HouseFilters(
        selection=[CalendarCell(day_no=day) for day in SELECTED_DAYS]
    )
    return houses.rating_grid(read_table(spark, data_dir, "house_sales"), filters)


def view_condition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-month heat map of mean price by view and condition, with one column per condition."""
    return houses.rating_heat_map(
        houses.rating_grid(read_table(spark, data_dir, "house_sales"))
    )


def _read_garden_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "garden_sales"), read_table(
        spark, data_dir, "garden_accounts"
    )


def garden_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with a flag for like-for-like prior-year comparisons."""
    return garden.date_dimension(read_table(spark, data_dir, "garden_sales"))


def garden_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date KPIs with the prior year, for every year and metric."""
    return cast_decimals_to_double(
        garden.headline_figures(read_table(spark, data_dir, "garden_sales"))
    )


def garden_ytd_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and running totals per product type with the prior year."""
    return cast_decimals_to_double(
        garden.running_by_product_type(read_table(spark, data_dir, "garden_sales"))
    )


def garden_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by year-over-year change in sales."""
    return cast_decimals_to_double(
        garden.country_ranking(
            *_read_garden_tables(spark, data_dir), GARDEN_YEAR, "sales"
        )
    )


def garden_variance_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the year-over-year change in sales by month, then country, then product."""
    return cast_decimals_to_double(
        garden.variance_waterfall(
            *_read_garden_tables(spark, data_dir), GARDEN_YEAR, "sales"
        )
    )


def garden_account_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's gross margin with its yearly sales, quantity and profit."""
    return cast_decimals_to_double(
        garden.account_profitability(*_read_garden_tables(spark, data_dir))
    )


def music_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the music store's revenue, units and averages, with its top and bottom locations and genres."""
    return cast_decimals_to_double(
        music.store_report(read_table(spark, data_dir, "music_lines"))
    )


def hospital_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times, surgery load and wait target attainment, overall and per department."""
    return hospital.wait_report(read_table(spark, data_dir, "hospital_visits"))


def satisfaction_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit ratings by department, gender and age band, and their relationship to wait time."""
    return hospital.satisfaction_report(read_table(spark, data_dir, "hospital_visits"))


def top_per_capita_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty per-capita carbon emitters of 2020 among countries with over five million people."""
    return emissions.top_emitters(read_table(spark, data_dir, "country_indicators"))


def emission_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top emitters' per-capita emissions from 2000 to 2020, with the change since the period began."""
    indicators_df = read_table(spark, data_dir, "country_indicators")
    return emissions.per_capita_trends(
        indicators_df, emissions.top_emitters(indicators_df)
    )


def emissions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly global emissions from coal, oil, gas and cement, with shares and ranks."""
    return emissions.world_totals(read_table(spark, data_dir, "fuel_emissions"))
