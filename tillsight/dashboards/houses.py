"""House sales dashboard: seven sheets with shared filters, including a calendar that cross-filters the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    concat,
    count,
    dayofmonth,
    dayofweek,
    last_day,
    lit,
    when,
)

from tillsight.functions.conditions import all_of, any_of, category_position
from tillsight.functions.dates import calendar_week, period_label
from tillsight.functions.numbers import fixed_width_bin
from tillsight.functions.text import format_postcode
from tillsight.operators.frames import unpivot_series, alias_columns
from tillsight.sources.scratch import materialize

# Display order of the ratings on the dashboard.
VIEW_ORDER = ("Excellent", "Good", "Average", "Fair", "No View")
CONDITION_ORDER = ("Poor- Worn out", "Fair- Badly worn", "Average", "Good", "Very Good")

# Bin width for each histogram sheet, keyed by column name.
BIN_WIDTHS = {"price": 31258, "bedrooms": 1.226, "bathrooms": 0.699}
SHEETS = (*BIN_WIDTHS, "view_condition", "calendar", "daily", "zipcode")


def _calendar_position() -> dict[str, Column]:
    sale_date = col("sale_date")
    return {
        "week_no": calendar_week(sale_date),
        "weekday_no": dayofweek(sale_date),
        "day_no": dayofmonth(sale_date),
    }


@dataclass(frozen=True)
class CalendarCell:
    """A calendar selection. Unset fields match any value, so setting only `week_no` selects the whole week.

    Week and weekday numbers are 1-based, and weeks start on Sunday.
    """

    day_no: int | None = None
    week_no: int | None = None
    weekday_no: int | None = None

    def matches(self) -> Column:
        criteria = {
            name: value for name, value in vars(self).items() if value is not None
        }
        return all_of(
            column == criteria[name]
            for name, column in _calendar_position().items()
            if name in criteria
        )


@dataclass(frozen=True)
class HouseFilters:
    """Dashboard filters, defaulting to the initial view. Range filters are inclusive and exclude nulls.

    `month` is any date in the month to show, or None for all months. An empty `selection` matches every day.
    """

    month: date | None = date(2014, 7, 1)
    years_built: tuple[int, int] = (1900, 2015)
    living_area: tuple[int, int] = (370, 7480)
    lot_area: tuple[int, int] = (746, 1651359)
    selection: Sequence[CalendarCell] = ()

    def in_period(self) -> Column:
        """Return the predicate on sale month and year built, which applies to every sheet."""
        year_built_filter = col("yr_built").between(
            *(date(year, 1, 1) for year in self.years_built)
        )
        if self.month is None:
            return year_built_filter
        return year_built_filter & col("sale_date").between(
            self.month.replace(day=1), last_day(lit(self.month))
        )

    def in_areas(self) -> Column:
        return col("sqft_living").between(*self.living_area) & col("sqft_lot").between(
            *self.lot_area
        )

    def is_picked(self) -> Column:
        return (
            any_of(cell.matches() for cell in self.selection)
            if self.selection
            else lit(True)
        )


def _measures() -> list[Column]:
    return [count("*").alias("houses"), avg("price").alias("avg_price")]


def calendar_grid(
    sales: DataFrame, filters: HouseFilters = HouseFilters()
) -> DataFrame:
    """Return the mean price and calendar position for each day. The calendar selection is not applied."""
    filtered_df = sales.filter(filters.in_period() & filters.in_areas()).dropna(
        subset="sale_date"
    )
    month = period_label(col("sale_date"), "M").alias("sale_month")
    return filtered_df.groupBy("sale_date").agg(
        month, *alias_columns(_calendar_position()), *_measures()
    )


def rating_grid(sales: DataFrame, filters: HouseFilters = HouseFilters()) -> DataFrame:
    """Return the mean price by view and condition rating. Unknown ratings are kept with a null sort position."""
    rating_cols = ["view_rating", "condition_rating"]
    filtered_df = sales.filter(
        filters.in_period() & filters.in_areas() & filters.is_picked()
    ).dropna(subset=rating_cols)
    return filtered_df.groupBy(*rating_cols).agg(
        category_position(col("view_rating"), VIEW_ORDER).alias("view_order"),
        category_position(col("condition_rating"), CONDITION_ORDER).alias(
            "condition_order"
        ),
        *_measures(),
    )


def rating_heat_map(grid: DataFrame) -> DataFrame:
    """Pivot the mean prices from `rating_grid` to one column per condition. Unknown ratings sort last on both axes.

    Column names are case-insensitive, so apostrophes are appended to a colliding name until it is unique.
    """
    grid = materialize(grid)
    unknown_conditions = (
        grid.filter("condition_order IS NULL")
        .agg(collect_set("condition_rating"))
        .first()[0]
    )
    conditions = [*CONDITION_ORDER, *sorted(unknown_conditions)]
    column_names = ["view_order", "view_rating"]
    for name in conditions:
        while name.lower() in map(str.lower, column_names):
            name += "'"
        column_names.append(name)
    pivoted_df = (
        grid.groupBy(*column_names[:2])
        .pivot("condition_rating", conditions)
        .max("avg_price")
    )
    return pivoted_df.toDF(*column_names).orderBy(
        asc_nulls_last("view_order"), "view_rating"
    )


def _fill_empty_bins(histogram: DataFrame, min_bin: int, max_bin: int) -> DataFrame:
    all_bins = histogram.sparkSession.range(min_bin, max_bin + 1).select(
        col("id").cast("string").alias("label")
    )
    return all_bins.join(histogram, "label", "full").fillna({"houses": 0})


def sheets(
    sales: DataFrame, filters: HouseFilters = HouseFilters()
) -> dict[str, DataFrame]:
    """Compute ``label``, ``houses`` and ``avg_price`` for every sheet in `SHEETS` in a single scan.

    Histogram labels are bin indices, and empty bins between populated ones are included.
    """
    in_area_range = filters.in_areas()
    is_selected = filters.is_picked()
    sheet_specs = {
        **{
            name: (in_area_range & is_selected, fixed_width_bin(col(name), width))
            for name, width in BIN_WIDTHS.items()
        },
        "view_condition": (
            in_area_range & is_selected,
            concat("view_rating", lit("|"), "condition_rating"),
        ),
        "calendar": (in_area_range, col("sale_date")),
        "daily": (is_selected, col("sale_date")),
        "zipcode": (is_selected, format_postcode(col("zipcode"))),
    }
    label_exprs = {
        sheet: when(predicate, label.cast("string"))
        for sheet, (predicate, label) in sheet_specs.items()
    }
    filtered_df = sales.filter(filters.in_period()).withColumn("paid", col("price"))
    unpivoted_df = unpivot_series(
        filtered_df, label_exprs, keep=["paid"], names=("sheet", "label")
    )
    summary_df = materialize(
        unpivoted_df.withColumnRenamed("paid", "price")
        .groupBy("sheet", "label")
        .agg(*_measures())
    )

    result = {
        sheet: summary_df.filter(col("sheet") == sheet).drop("sheet")
        for sheet in SHEETS
    }
    bin_no = col("label").cast("bigint")
    bin_ranges = (
        summary_df.filter(col("sheet").isin(*BIN_WIDTHS))
        .groupBy("sheet")
        .agg(F.min(bin_no), F.max(bin_no))
    )
    return result | {
        sheet: _fill_empty_bins(result[sheet], *bounds)
        for sheet, *bounds in bin_ranges.collect()
    }
