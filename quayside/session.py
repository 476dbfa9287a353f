"""Spark session creation and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that must be configured before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load reuses the same plans for every batch, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for each column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the caller or the cluster configuration.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join, avoiding a sort, when every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Valid JSON may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # This is also the minimum split size, so with the 4 MB default a small table is scanned on a single core.
    "spark.sql.files.openCostInBytes": "512k",
}

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Jobs can also run on any session supplied by the caller."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in PREFERRED_SETTINGS.items():
        set_if_unset(spark, name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to saturate the cluster, even if it has not finished scaling up."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Read a size setting such as ``10MB`` and return it in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def set_if_unset(spark: SparkSession, name: str, value: object) -> None:
    """Apply a session setting unless it is already set. Intended for settings with no per-query option."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
