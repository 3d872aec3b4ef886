"""General-purpose column expression helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else F.lit(True)


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))


def has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a near-zero variance test."""
    return F.min(column) < F.max(column)


def clamp(value: Column, limit: int) -> Column:
    """Clamp a non-null value to the range [`-limit`, `limit`]."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))


def lookup(mapping: Mapping, key: Column) -> Column:
    """Look up `key` in a small Python mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    map_column = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_column, key)
