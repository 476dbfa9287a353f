"""Size estimation helpers for choosing join strategies and partition counts."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from quayside.session import (
    get_setting_bytes,
    changed_settings,
    get_shuffle_partitions,
    get_target_parallelism,
)
from quayside.workspace import materialize

#: Target number of narrow rows, such as keys or key pairs, per aggregation or sort task.
ROWS_PER_TASK = 2_000_000

_MAX_TASKS = 2**31 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. It is based on file sizes and does not trigger a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast threshold."""
    return estimate_size_bytes(rows) <= get_setting_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def estimate_shuffle_partitions(rows: DataFrame) -> int:
    """Estimate the useful number of shuffle partitions for ``rows``. AQE would coalesce any more than this."""
    min_partition_bytes = get_setting_bytes(
        rows.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )
    return min(
        estimate_size_bytes(rows) // min_partition_bytes + 1,
        get_shuffle_partitions(rows.sparkSession),
    )


def with_size_statistics(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to get accurate size statistics, unless it can already be broadcast.

    Use this for a join input that is likely to be small. The optimizer assumes a filter or aggregate is as large
    as its input and would needlessly shuffle the other side of the join. Materializing is far cheaper.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def count_full_splits(rows: DataFrame) -> int:
    """Estimate how many maximum-size input splits ``rows`` would fill."""
    return estimate_size_bytes(rows) // get_setting_bytes(
        rows.sparkSession, "spark.sql.files.maxPartitionBytes"
    )


def packed(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` based on its size, so many small input files don't produce as many small output files."""
    return rows.coalesce(
        min(
            max(count_full_splits(rows), get_target_parallelism(rows.sparkSession)),
            _MAX_TASKS,
        )
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by ``key`` to parallelize compute-heavy work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    num_partitions = estimate_shuffle_partitions(rows)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > count_full_splits(rows) + 1
        else rows
    )


def size_tasks_for_rows(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily size scans and shuffles of ``n_rows`` rows to at least one task per :data:`ROWS_PER_TASK` rows.

    Spark sizes tasks by compressed bytes. A key compresses to a few bytes but takes dozens in a hash table, so a
    seemingly small task may need gigabytes. Materialize the result inside the ``with`` block; a lazy DataFrame
    evaluated later runs without these settings.
    """
    num_partitions = min(n_rows // ROWS_PER_TASK + 1, _MAX_TASKS)
    min_partitions_key = "spark.sql.files.minPartitionNum"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    settings = {
        "spark.sql.shuffle.partitions": max(
            num_partitions, get_shuffle_partitions(spark)
        ),
        min_partitions_key: max(
            num_partitions,
            int(
                spark.conf.get(min_partitions_key, None)
                or spark.sparkContext.defaultParallelism
            ),
        ),
        # AQE still coalesces small partitions, but only up to a size that is safe if rows compress to one byte.
        advisory_size_key: min(
            ROWS_PER_TASK, get_setting_bytes(spark, advisory_size_key)
        ),
    }
    return changed_settings(spark, settings)
