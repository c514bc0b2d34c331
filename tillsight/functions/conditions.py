"""Helpers for combining predicates and deriving labels from rules."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit, nullif, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true for rows where all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    labels = [when(condition, label) for label, condition in rules.items()]
    return coalesce(*labels, lit(default).cast("string"))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the label of the first rule that evaluates to false or null, or null if all rules pass."""
    return first_match({label: ~rule.eqNullSafe(True) for label, rule in rules.items()})


def category_position(value: Column, categories: Sequence[str]) -> Column:
    """Return the 1-based position of the value in `categories`, or null if it is not found."""
    return nullif(array_position(lit(list(categories)), value), lit(0)).cast("int")
