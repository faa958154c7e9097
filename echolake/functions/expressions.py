"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a large expression per SparkContext, as building it takes hundreds of JVM calls."""

    @lru_cache(maxsize=32)
    def cached_build(_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once however often it is used."""
    return F.transform(F.array(value), body)[0]


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide a count by ``divisor`` and round up, using exact integer arithmetic."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def isin_null_safe(value: Column, choices: Collection[object]) -> Column:
    """Like ``isin``, except that ``None`` among the choices matches null."""
    is_match = value.isin([choice for choice in choices if choice is not None])
    return is_match | value.isNull() if None in choices else is_match


def most_common(value: Column, count: Column) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct((-count).alias("order"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]


def array_median(values: Column) -> Column:
    """Return the lower median of a small array, or null if it is empty."""
    return F.get(F.sort_array(values), F.shiftright(F.size(values) - 1, 1))


def map_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``combine(previous, current)`` to each pair of consecutive array elements."""
    pair_count = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, pair_count), F.slice(values, 2, pair_count), combine
    )
