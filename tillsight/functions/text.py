"""Column functions for cleaning strings and formatting labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    nullif,
    split_part,
    substring,
    substring_index,
    trim,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; a plain ``trim`` removes only spaces."""
    return trim(text, lit(WHITE_SPACE))


def truncate_label(text: Column, width: int = 40) -> Column:
    """Truncate an axis label longer than `width` characters and append an ellipsis."""
    return when(
        length(text) > width, concat(substring(text, 1, width), lit("..."))
    ).otherwise(text)


def format_postcode(postcode: Column) -> Column:
    """Zero-pad a numeric postcode to at least five digits."""
    return when(postcode.isNotNull(), format_string("%05d", postcode))


def _address_field(address: Column, position: int) -> Column:
    return nullif(trim(split_part(address, lit(","), lit(position))), lit(""))


def address_city(address: Column) -> Column:
    """Extract the city from a ``street, city, ST zip`` address, or return null if it is missing."""
    return _address_field(address, 2)


def address_state(address: Column) -> Column:
    """Extract the state from a ``street, city, ST zip`` address, or return null if it is missing."""
    return substring_index(_address_field(address, 3), " ", 1)


def city_label(address: Column) -> Column:
    """Return ``City (ST)`` to disambiguate same-named cities across states, or null if either part is missing."""
    return concat(address_city(address), lit(" ("), address_state(address), lit(")"))
