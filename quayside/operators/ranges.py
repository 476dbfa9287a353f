"""Range-partitioned lookup joins for results that must be sorted by the join key.

Spark hash-partitions a join by its key, then shuffles the wider result again to sort it. This module
range-partitions both sides instead, so one shuffle serves both the join and the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    lit,
    ntile,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from quayside.operators.frames import union_by_name
from quayside.operators.joins import lookup_join
from quayside.session import get_shuffle_partitions
from quayside.sizes import fits_broadcast

MIN_ROWS_PER_RANGE = 25_000
SAMPLES_PER_RANGE = 1_000
MAX_SAMPLES = 1_000_000

_RANGE_COLUMN = "_range"
_MAX_BIGINT = 2**63 - 1


class RangePartitioner:
    """Partitions a fact and a dimension table into ascending key ranges of roughly equal size, one per task.

    ``tiebreakers`` are ``bigint`` columns of ``fact_df`` that distinguish rows with the same key, so a hot key
    can span several ranges. Range boundaries are sampled. They affect load balancing but never the result.
    """

    def __init__(
        self,
        fact_df: DataFrame,
        dimension_df: DataFrame,
        key: str,
        tiebreakers: Sequence[str],
    ) -> None:
        self._key, self._ties = key, list(tiebreakers)
        self._position = struct(key, *tiebreakers)
        positions_df = union_by_name(
            [fact_df.select(key, *tiebreakers), dimension_df.select(key)]
        ).select(self._position.alias("position"))
        row_count = positions_df.count()
        # Use at least two ranges: Spark may consider a single partition too large to join and reshuffle it by hash.
        self._tasks = max(
            min(
                row_count // MIN_ROWS_PER_RANGE,
                get_shuffle_partitions(fact_df.sparkSession),
            ),
            2,
        )
        self._cuts = _sample_range_boundaries(positions_df, row_count, self._tasks)
        self._cuts_type = ArrayType(positions_df.schema["position"].dataType)

    def assign(self, fact_df: DataFrame) -> DataFrame:
        """Add each row's range ID. The tiebreaker columns can be dropped afterwards.

        The binary search is unrolled into one projection per level so that it benefits from code generation.
        """
        df = fact_df.withColumns({"_position": self._position, _RANGE_COLUMN: lit(0)})
        range_id = col(_RANGE_COLUMN)
        position = col("_position")
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = ",".join(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(from_json(lit(f"[{pivots}]"), self._cuts_type), range_id)
            df = df.withColumn(
                _RANGE_COLUMN, 2 * range_id + when(position >= pivot, 1).otherwise(0)
            )
        return df.drop("_position")

    def shuffle(self, assigned_df: DataFrame) -> DataFrame:
        """Repartition the rows, using the range ID as the partition ID."""
        return assigned_df.repartitionById(self._tasks, _RANGE_COLUMN)

    def lookup(self, partitioned_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Run a :func:`lookup_join` that preserves range partitioning, so a per-partition sort gives a global order."""
        if fits_broadcast(dimension_df):
            return lookup_join(partitioned_df, dimension_df, self._key)
        replicated_df = self.shuffle(self._in_every_range_of_key(dimension_df)).hint(
            "merge"
        )
        # Range partitioning has already spread the hot keys, so no salting is needed.
        return lookup_join(
            partitioned_df,
            replicated_df,
            [self._key, _RANGE_COLUMN],
            keys_like=partitioned_df.limit(0),
        )

    def _in_every_range_of_key(self, dimension_df: DataFrame) -> DataFrame:
        for bound_col, tiebreaker_value in (("_first", None), ("_last", _MAX_BIGINT)):
            bound_df = dimension_df.withColumns(
                dict.fromkeys(self._ties, lit(tiebreaker_value).cast("bigint"))
            )
            dimension_df = self.assign(bound_df).withColumnRenamed(
                _RANGE_COLUMN, bound_col
            )
        range_id = explode(sequence("_first", "_last"))
        return dimension_df.withColumn(_RANGE_COLUMN, range_id).drop(
            "_first", "_last", *self._ties
        )


def _sample_range_boundaries(
    positions_df: DataFrame, row_count: int, num_ranges: int
) -> list[str]:
    """Return the lower bound of every range but the first, as JSON. The sample is capped and sorted in one task."""
    sample_size = min(num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES, row_count)
    sample_df = positions_df.sample(sample_size / max(row_count, 1), seed=0)
    bucketed_df = sample_df.withColumn(
        _RANGE_COLUMN, ntile(num_ranges).over(Window.orderBy("position"))
    )
    lower_bounds = (
        bucketed_df.groupBy(_RANGE_COLUMN).agg(to_json(F.min("position"))).collect()
    )
    return [bound for _, bound in sorted(lower_bounds)[1:]]
