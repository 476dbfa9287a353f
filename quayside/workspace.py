"""Scratch space in the cluster's shared directory, where intermediate results survive executor loss."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quayside.locations import TemporaryFolder
from quayside.session import get_setting_bytes, get_shuffle_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return "file://" + os.path.join(tempfile.gettempdir(), "quayside")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory, removed when the application or a :func:`temporary_results` block exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder.url


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory and return a DataFrame that reads them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    url = create_scratch_folder(spark, "result")
    _coalesce_small_output(rows).write.mode("append").parquet(url)
    return spark.read.schema(rows.schema).parquet(url)


def _coalesce_small_output(rows: DataFrame) -> DataFrame:
    """Limit a small result's output file count based on its input size when AQE partition coalescing is disabled."""
    spark = rows.sparkSession
    aqe_config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(key).lower() == "true" for key in aqe_config_keys):
        return rows
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    max_input_bytes = max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    n_splits = max_input_bytes // get_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    n_files = max(n_splits, spark.sparkContext.defaultParallelism)
    return (
        rows.repartition(n_files)
        if 2 * n_files < get_shuffle_partitions(spark)
        else rows
    )


@contextmanager
def kept_in_place(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disks for the duration of a block, for reuse by steps that share a key.

    Unlike :func:`materialize`, this preserves partitioning and sort order. Lost partitions are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


@contextmanager
def temporary_results(wait: bool = True) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Remove the block's scratch directories on exit, so they don't accumulate in long-running jobs or streams.

    Yields a variant of :func:`materialize` for results that must outlive the block. If ``wait`` is false,
    cleanup runs in the background and still completes before the application exits.
    """
    outer_context = copy_context()
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield lambda rows: outer_context.run(materialize, rows)
    finally:
        _scoped_folders.reset(token)
        cleanup_pool = ThreadPoolExecutor(max_workers=1)
        futures = [cleanup_pool.submit(folder.remove) for folder in folders]
        cleanup_pool.shutdown(wait=False)
        if wait:
            for future in futures:
                future.result()
