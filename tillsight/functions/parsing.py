"""Parse strings into numbers and timestamps. Malformed input returns null instead of raising."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from tillsight.functions.dates import SECONDS_PER_DAY

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"

# Excel serial dates count days from this epoch and end at the year 9999.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_RANGE = (-693_593, 2_958_465.99999)


class TimestampFormat(NamedTuple):
    """A regex that matches a timestamp format, and the replacement template that converts it to ISO 8601."""

    pattern: str
    iso_template: str


_YEAR = r"((?!0000)\d{4})"

ISO_SECONDS = TimestampFormat(rf"{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d", "$0")
COMPACT_SECONDS = TimestampFormat(
    rf"{_YEAR}(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3 $4:$5:$6"
)
MONTH_FIRST = TimestampFormat(rf"(\d\d?)/(\d\d?)/{_YEAR} (\d\d?:\d\d)", "$3-$1-$2 $4")
MONTH_FIRST_PADDED = TimestampFormat(
    rf"(\d\d)/(\d\d)/{_YEAR} (\d\d:\d\d)", "$3-$1-$2 $4"
)
MONTH_FIRST_SHORT_YEAR = TimestampFormat(
    r"(\d\d)/(\d\d)/(\d\d) (\d\d:\d\d)", "20$3-$1-$2 $4"
)
YEAR_ONLY = TimestampFormat(_YEAR, "$1-01-01")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(
    text: Column, data_type: str = "bigint", *, zero_fraction: bool = True
) -> Column:
    """Parse an integer. With `zero_fraction`, also accept ``123.0``, as spreadsheets often export IDs that way."""
    trimmed = trim(text)
    is_valid = _full_match(
        trimmed, r"[+-]?\d+(\.0*)?" if zero_fraction else r"[+-]?\d+"
    )
    return when(is_valid, substring_index(trimmed, ".", 1).try_cast(data_type))


def parse_double(text: Column, *, exponent: bool = True) -> Column:
    """Parse a strictly numeric string as a double. A plain cast would also accept ``NaN``, ``Infinity`` and ``12d``."""
    trimmed = trim(text)
    is_valid = _full_match(
        trimmed, _DECIMAL_PATTERN + (r"([eE][+-]?\d+)?" if exponent else "")
    )
    return when(is_valid, trimmed.try_cast("double"))


def parse_timestamp(text: Column, *formats: TimestampFormat) -> Column:
    """Parse a string in any of the given formats as a ``timestamp_ntz``.

    Converting to an ISO string first bypasses the session time zone and Spark's legacy parser. With format strings,
    a time in a daylight-saving gap is shifted, and slightly malformed input raises even in ``try_to_timestamp``.
    """
    iso_strings = [
        when(_full_match(text, pattern), regexp_replace(text, pattern, template))
        for pattern, template in formats
    ]
    return coalesce(*iso_strings).try_cast("timestamp_ntz")


def serial_timestamp(days: Column) -> Column:
    """Convert an Excel serial date (fractional days) to a timestamp, rounded to the nearest second."""
    seconds = when(days.between(*_SERIAL_RANGE), floor(days * SECONDS_PER_DAY + 0.5))
    return lit(_SERIAL_EPOCH).cast("timestamp_ntz") + seconds.cast("interval second")
