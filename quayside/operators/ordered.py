"""Skew-resistant running aggregates and lag/lead that avoid processing a whole group in one task.

A window partitioned by key sends a hot key to a single task, and an unpartitioned window sends all
rows to one. This module splits each large group at sampled boundaries into roughly equal slices.
Window functions run within each slice, and carry-over values from the group's other slices are then
joined on. The carry-over table has at most two rows per boundary, and the number of boundaries is
capped, so it is broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from quayside.functions.evaluation import is_one_of
from quayside.sizes import estimate_shuffle_partitions
from quayside.workspace import materialize

SLICES_PER_TASK = 8
ROWS_PER_SLICE = 1_000_000
MAX_BOUNDARIES = 65_535
SAMPLES_PER_BOUNDARY = 16

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation decomposed into four steps so that it can be evaluated per slice."""

    in_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    carried: Callable[[str, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value``, including the current row."""
    return WindowMeasure(
        in_slice=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        slice_summary=lambda order: F.sum(value),
        carried=lambda summary_col, window: F.sum(summary_col).over(
            _cumulative_frame(window, -1)
        ),
        combined=lambda local, carry: coalesce(local + carry, local, carry),
    )


def running_max(value: Column, include_current: bool = True) -> WindowMeasure:
    """Return a measure for the cumulative maximum of ``value``, including the current row by default."""
    return WindowMeasure(
        in_slice=lambda window: F.max(value).over(
            _cumulative_frame(window, 0 if include_current else -1)
        ),
        slice_summary=lambda order: F.max(value),
        carried=lambda summary_col, window: F.max(summary_col).over(
            _cumulative_frame(window, -1)
        ),
        combined=greatest,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct; null for a group's first row."""
    return _adjacent_row_measure(struct(*columns), lag, max_by)


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct; null for a group's last row."""
    return _adjacent_row_measure(struct(*columns), lead, min_by)


def _adjacent_row_measure(
    row: Column, offset_fn: Callable[..., Column], agg_fn: Callable[..., Column]
) -> WindowMeasure:
    return WindowMeasure(
        in_slice=lambda window: offset_fn(row).over(window),
        slice_summary=lambda order: agg_fn(row, order),
        carried=lambda summary_col, window: offset_fn(summary_col).over(window),
        combined=coalesce,
    )


class SlicedOrder:
    """An ascending, nulls-first ordering within groups that splits large groups into slices.

    Slice boundaries are sampled from ``reference_df``, which needs only the ``partition_by`` and ``order``
    columns. Boundaries affect load balancing but never the result, so ``reference_df`` can be the raw
    source table when the scanned DataFrame is expensive to compute.
    """

    def __init__(
        self, reference_df: DataFrame, partition_by: Sequence[str], order: Sequence[str]
    ) -> None:
        self._by = list(partition_by)
        self._order = list(order)
        self._group = struct(lit(0).alias("_all"), *partition_by)
        group_hash = f"xxhash64({', '.join(['0', *partition_by])})"
        self._position = expr(f"struct({group_hash} AS _hash, {', '.join(order)})")

        positions_df = reference_df.select(self._position.alias("position"))
        self._cuts_type = ArrayType(positions_df.schema["position"].dataType)
        num_partitions = estimate_shuffle_partitions(reference_df)
        # Don't split groups if the whole table would end up in one partition anyway.
        sample = (
            []
            if partition_by and num_partitions == 1
            else _sample_slice_boundaries(positions_df, num_partitions)
        )
        large_groups = {
            group
            for group, count in Counter(group for group, _ in sample).items()
            if count > 1 or not partition_by
        }
        self._cuts = list(
            dict.fromkeys(
                boundary for group, boundary in sample if group in large_groups
            )
        )
        self._is_cut = is_one_of(group_hash, large_groups)

    def scan(self, df: DataFrame, *passes: Mapping[str, WindowMeasure]) -> DataFrame:
        """Add one column per measure. Each pass can reference columns added by earlier passes.

        ``order`` must be unique within each group, so aggregate ties and remove duplicates first.
        """
        df = self._with_slice(df)
        for pass_index, measures in enumerate(passes):
            # A sliced pass reads its input twice, so materialize to avoid recomputing earlier passes.
            df = self._add(
                materialize(df) if pass_index and self._cuts else df, measures
            )
        return df.drop("_slice")

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, or 0 if its group isn't split.

        The binary search is unrolled into one projection per level so that it benefits from code
        generation. A loop in a higher-order function would be interpreted for every row.
        """
        df = df.withColumns(
            {"_position": when(self._is_cut, self._position), "_slice": lit(0)}
        )
        slice_id = col("_slice")
        position = col("_position")
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = ",".join(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(
                from_json(lit(f"[{pivots}]"), self._cuts_type, _JSON_TIMESTAMP_OPTIONS),
                slice_id,
            )
            df = df.withColumn(
                "_slice", 2 * slice_id + when(position >= pivot, 1).otherwise(0)
            )
        return df.drop("_position")

    def _add(self, df: DataFrame, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        slice_window = Window.partitionBy(*self._by, "_slice").orderBy(*self._order)
        local_cols = {
            name: measure.in_slice(slice_window) for name, measure in measures.items()
        }
        if not self._cuts:
            return df.withColumns(local_cols)
        combined_cols = {
            name: measure.combined(col(name), col(f"_carried.{name}"))
            for name, measure in measures.items()
        }
        join_condition = (self._group == col("_group")) & (
            col("_slice") == col("_carried_to")
        )
        return (
            df.withColumns(local_cols)
            .join(broadcast(self._carry(df, measures)), join_condition, "left")
            .withColumns(combined_cols)
            .drop("_group", "_carried_to", "_carried")
        )

    def _carry(self, df: DataFrame, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """For each slice of a split group, compute the carry-over values from the group's other slices."""
        order = struct(*self._order)
        summaries_df = (
            df.where(self._is_cut)
            .groupBy(self._group.alias("_group"), col("_slice").alias("_carried_to"))
            .agg(
                *[
                    measure.slice_summary(order).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        # A group has at most MAX_BOUNDARIES + 1 summaries. The second partition key is always false; it
        # only suppresses Spark's single-partition warning when there are no grouping columns.
        group_window = Window.partitionBy("_group", col("_carried_to") < 0).orderBy(
            "_carried_to"
        )
        carry_cols = [
            measure.carried(name, group_window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries_df.select(
            "_group", "_carried_to", struct(*carry_cols).alias("_carried")
        )


def _sample_slice_boundaries(positions_df: DataFrame, num_partitions: int) -> list[Row]:
    """Sample about one boundary per target slice, up to ``MAX_BOUNDARIES``, as (group hash, position JSON) rows.

    Gaps between randomly sampled rows vary widely, so this oversamples and keeps evenly spaced rows.
    """
    row_count = positions_df.count()
    target_slices = max(SLICES_PER_TASK * num_partitions, row_count // ROWS_PER_SLICE)
    sample_size = min(
        target_slices * SAMPLES_PER_BOUNDARY, MAX_BOUNDARIES // 2, row_count
    )
    sample_df = (
        positions_df.sample(sample_size / max(row_count, 1), seed=0)
        .orderBy("position")
        .limit(MAX_BOUNDARIES)
    )
    return sample_df.select(
        "position._hash", to_json("position", _JSON_TIMESTAMP_OPTIONS)
    ).collect()[:: max(sample_size // target_slices, 1)]


def add_row_numbers(
    df: DataFrame, output_col: str, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``df`` is evaluated several times."""
    numbered_df = SlicedOrder(df, [], order).scan(df, {output_col: running_sum(lit(1))})
    return numbered_df.withColumn(output_col, col(output_col) + after)
