"""Arithmetic and aggregate expressions that safely handle division by zero, NaN and empty input."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnan,
    lit,
    log10,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from tillsight.schemas import MONEY_SCALE


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Divide as doubles, returning `default` if the denominator is 0 or either operand is null."""
    quotient = try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
    return quotient if default is None else coalesce(quotient, lit(float(default)))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the numerator as a percentage of the denominator, or null if the denominator is 0."""
    return safe_divide(numerator, denominator) * 100


def percent_change(current: Column, baseline: Column) -> Column:
    """Return the percentage change from the baseline, or null if the baseline is 0."""
    return percent(current - baseline, baseline)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally over only the rows matching `where`. Return 0 if there are no non-null values."""
    filtered_value = (
        _to_column(value) if where is None else when(where, _to_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))


def divide_amount(amount: Column | str, count: Column | str) -> Column:
    """Divide a decimal amount by a count so that equal quotients, such as 0.30 / 3 and 0.10 / 1, give the same double.

    Both operands are scaled to integers first, so rounding only occurs in the division.
    """
    scale_factor = Decimal(10**MONEY_SCALE)
    return safe_divide(
        _to_column(amount) * scale_factor, _to_column(count) * scale_factor
    )


def mean(value: Column | str) -> Column:
    """Compute a group's mean as a double. Spark's ``avg`` would round decimal amounts to a limited scale."""
    return divide_amount(F.sum(value), F.count(value))


def has_variation(value: Column | str) -> Column:
    """Check whether a group's values differ. Floating-point error can give a constant column nonzero variance."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null. Return null if either is constant."""
    both_vary = has_variation(when(y.isNotNull(), x)) & has_variation(
        when(x.isNotNull(), y)
    )
    return when(
        both_vary, try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other number."""
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return (value > -math.inf) & (value < math.inf)


def log_scale(value: Column) -> Column:
    """Return ``log10(value + 1)``, which maps 0 to 0, or null where the logarithm is undefined."""
    return log10(value + 1)


def fixed_width_bin(value: Column, width: float, origin: float = 0) -> Column:
    """Return the value's bin index, with bin 0 starting at `origin`. Non-finite values return null."""
    return when(is_finite(value), floor((value - origin) / width))
