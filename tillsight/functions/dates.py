"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    date_add,
    date_format,
    dayofweek,
    dayofyear,
    floor,
    get,
    lit,
    month,
    trunc,
    weekday,
    year,
)

SECONDS_PER_DAY = 86_400
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
GRAINS = ("D", "W", "M")


def timestamp_literal(value: date | None) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal. Plain ``lit`` applies the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from start to end, rounded down. Crossing midnight does not add a day."""
    seconds = (end - start).cast("decimal(18,6)").cast("double")
    return floor(seconds / SECONDS_PER_DAY).cast("int")


def period_start(timestamp: Column, grain: str) -> Column:
    """Truncate to the start date of the day (D), Monday-based week (W) or month (M), giving a cheap grouping key."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = timestamp.cast("date")
    return day if grain == "D" else trunc(day, "week" if grain == "W" else "month")


def period_label(timestamp: Column, grain: str) -> Column:
    """Format the period as ``2011-01-05`` (D), ``2011-01-03/2011-01-09`` (W) or ``2011-01`` (M)."""
    start = period_start(timestamp, grain)
    if grain == "W":
        return concat(start.cast("string"), lit("/"), date_add(start, 6).cast("string"))
    return date_format(start, "yyyy-MM") if grain == "M" else start.cast("string")


def weekday_number(timestamp: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the full English day name for a `weekday_number`."""
    return get(lit(list(WEEKDAYS)), iso_weekday - 1)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Derive the calendar columns stored alongside an invoice timestamp."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "year_month": period_label(timestamp, "M"),
        "day_of_week": weekday_name(weekday_number(timestamp)),
    }


def calendar_week(day: Column) -> Column:
    """Return the week of the year, where weeks start on Sunday and week 1 contains 1 January."""
    year_start_offset = dayofweek(trunc(day, "year")) - 1
    return ceil((dayofyear(day) + year_start_offset) / 7).cast("int")
