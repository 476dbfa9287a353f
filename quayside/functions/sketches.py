"""Approximate distinct counts using HyperLogLog sketches, which can be merged across tasks and groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# Sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a sketch."""
    # Hash first to support any data type, as well as empty strings, which the sketch would otherwise ignore.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, independent of row order, partitioning and duplicates.

    An unmerged sketch's estimate depends on insertion order, so the sketch is merged with itself first.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
