"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, posexplode, struct, to_json


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column, **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key; ``aggregates`` are computed over all the key's rows.

    This uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    return (
        df.groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), order_by).alias("_latest"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .select(
            *[f"_latest.{name}" if name in value_cols else name for name in df.columns]
        )
    )


def preview(df: DataFrame, num_rows: int) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows as ``row_no`` and ``row_json``.

    ``take`` scans partitions only until it has enough rows, whereas a ``limit`` inside a larger plan
    would launch a task for every file.
    """
    json_rows = df.select(to_json(struct("*"), {"ignoreNullFields": "false"})).take(
        num_rows
    )
    json_strings = lit([row[0] for row in json_rows]).cast("array<string>")
    numbered = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(json_strings)
    )
    return numbered.selectExpr("pos + 1 AS row_no", "col AS row_json")
