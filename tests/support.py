"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import gzip
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from quayside.sources.literals import create_literal_df


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties because they may have rounding differences."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a sorted list of tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    differences = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_is_close, *pair))
    ]
    assert differences[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def write_files(
    directory: Path, files: Mapping[str, str], modified_at: datetime | None = None
) -> str:
    """Write files under ``directory`` and return its path. Files ending in .gz are gzip-compressed."""
    for name, text in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        if modified_at:
            mtime = modified_at.replace(tzinfo=timezone.utc).timestamp()
            os.utime(path, (mtime, mtime))
    return str(directory)


def executed_plan(rows: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


_captured_plans: ContextVar[list[str] | None] = ContextVar("noted_plans", default=None)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written in this context, including background writes."""
    token = _captured_plans.set(plans := [])
    try:
        yield plans
    finally:
        _captured_plans.reset(token)


def noting_writer(rows: DataFrame) -> DataFrameWriter:
    """Record the plan for :func:`written_plans` and return a writer. Replaces ``DataFrame.write`` in tests."""
    if (plans := _captured_plans.get()) is not None:
        plans.append(executed_plan(rows))
    return DataFrameWriter(rows)


def largest_partition_share(rows: DataFrame, of: int) -> float:
    """Return the fraction of rows in the largest partition, asserting that the total row count is ``of``."""
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == of
    return max(partition_sizes) / of


# Disable broadcast joins and partition coalescing so small inputs exercise the same code paths as large ones.
LARGE_CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}
