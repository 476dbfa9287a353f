"""Helpers that reduce the cost of building and evaluating column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, lit, substr, transform


def is_one_of(expression: str, values: Iterable[int]) -> Column:
    """Check whether a ``bigint`` SQL expression is in ``values``. Avoids the per-value JVM call made by ``isin``."""
    in_list = ", ".join(f"{value}L" for value in sorted(values))
    return expr(f"{expression} IN ({in_list})" if in_list else "false")


def with_pushdown_barrier(value: Column | str) -> Column:
    """Block predicate pushdown past ``value`` so downstream filters don't recompute it.

    Spark pushes filters below projections and inlines the projected expression at every reference.
    It doesn't push them below a generator.
    """
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def byte_substring(text: Column, start: int, length: Column | None = None) -> Column:
    """Return a substring by 1-based UTF-8 byte position. Character indexing would scan the whole string."""
    return substr(text.cast("binary"), lit(start), length).cast("string")
