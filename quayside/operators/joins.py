"""Skew-resistant joins for data in which a few hot keys account for most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quayside.functions.evaluation import is_one_of
from quayside.session import get_shuffle_partitions
from quayside.sizes import fits_broadcast, with_size_statistics
from quayside.workspace import materialize

HOT_KEY_ROWS = 25_000
MAX_HOT_KEYS = 1_000
SALTS_PER_TASK = 4
TILE_ROWS = 1_000
_SAMPLES_PER_HOT_KEY = 25

SOURCE_ROW_ID_COLUMN = "_origin"


def with_source_row_id(scan: DataFrame) -> DataFrame:
    """Add a row id to a table scan, so later lookup joins can salt by it instead of by partition id.

    Partition ids are too coarse for duplicate rows, which compress so well that one task may read them all,
    and for chained lookups, each of which concentrates a hot key in fewer partitions. Never apply this after
    a shuffle: only a scan has a deterministic row order across task retries.
    """
    return scan.withColumn(SOURCE_ROW_ID_COLUMN, monotonically_increasing_id())


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. The dimension is broadcast if it is small
    enough. Otherwise this falls back to :func:`salted_join`.
    """
    if fits_broadcast(dimension):
        return facts.join(
            broadcast(dimension), [on] if isinstance(on, str) else list(on), how
        )
    return salted_join(facts, dimension, on, how, keys_like)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key's fact rows across all tasks and replicates its dimension rows.

    Hot keys are detected by sampling ``facts``. If that is expensive to compute, pass a plain scan
    with the same join keys as ``keys_like``. The sample affects only partition balance, never the result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(facts.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"CAST({key} AS {dtypes[key]})" for key in join_keys)
    )
    hot_hashes = _find_hot_key_hashes(
        facts if keys_like is None else keys_like, key_hash
    )
    if not hot_hashes:
        return facts.join(dimension, join_keys, how)

    is_hot = is_one_of(key_hash, hot_hashes)
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    salt_source = (
        col(SOURCE_ROW_ID_COLUMN)
        if SOURCE_ROW_ID_COLUMN in facts.columns
        else spark_partition_id()
    )
    salted = facts.withColumn(
        "_salt", when(is_hot, salt_source % num_salts).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def left_join_small_to_large(
    small_df: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    """Left-join a DataFrame that is expected to be small to a table with one row per key.

    Spark can't broadcast the left side of a left join, and would shuffle the whole table. If the join keys
    are small enough to broadcast, the table is filtered to those keys first.
    """
    if not fits_broadcast(table):
        small_df = with_size_statistics(small_df)
        table = prefilter_by_keys(table, small_df.select(key))
    return small_df.join(table, key, "left")


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large ``table`` to ``keys`` to reduce a later shuffle, if the keys are small enough to broadcast."""
    if fits_broadcast(table) or not fits_broadcast(keys := with_size_statistics(keys)):
        return table
    return table.join(broadcast(keys), keys.columns, "left_semi")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, same_keys: bool = False
) -> DataFrame:
    """Inner-join two DataFrames in which a key may have many rows on both sides. Each side is read twice.

    A key with more than ``TILE_ROWS`` squared output rows is split into tiles, which are spread across all tasks.
    Set ``same_keys`` if each key has the same row count on both sides, as in a self-join, to count only one side.
    """
    counts = [
        df.groupBy(key).agg(count("*").alias(name))
        for df, name in ((left, "_rows"), (right, "_columns"))
    ]
    key_counts = (
        counts[0].withColumn("_columns", col("_rows"))
        if same_keys
        else counts[0].join(counts[1], key)
    )
    hot_keys = materialize(
        key_counts.where(col("_rows") > TILE_ROWS**2 / col("_columns"))
    )
    if hot_keys.isEmpty():
        return left.join(right, key)
    tile_keys = [key, "_rows", "_columns"]

    def assign_tiles(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts, num_replicas = (
            ceil(coalesce(name, lit(1)) / TILE_ROWS) for name in (salt_col, replica_col)
        )
        salted = lookup_join(rows, hot_keys, key, "left").withColumn(
            salt_col, pmod(xxhash64(*rows.columns), num_salts)
        )
        replicated = salted.withColumn(
            replica_col, explode(sequence(lit(0), num_replicas - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), *tile_keys
        )

    return (
        assign_tiles(left, "_rows", "_columns")
        .join(assign_tiles(right, "_columns", "_rows"), tile_keys)
        .drop(*tile_keys[1:])
    )


def reduce_hot_keys(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    keys_like: DataFrame,
) -> DataFrame:
    """Pre-aggregate the hot keys in ``rows`` with ``aggregate`` to avoid skew in a later shuffle by ``key``.

    Other rows pass through without the aggregation's shuffle. Hot keys are detected by sampling ``keys_like``, so
    downstream results must not depend on which rows were pre-aggregated. If there are hot keys, ``rows`` is read twice.
    """
    key_hash = f"xxhash64({key})"
    hot_hashes = _find_hot_key_hashes(keys_like, key_hash)
    if not hot_hashes:
        return rows
    is_hot = is_one_of(key_hash, hot_hashes)
    return rows.where(~is_hot).unionByName(aggregate(rows.where(is_hot)))


def _find_hot_key_hashes(rows: DataFrame, key_hash: str) -> list[int]:
    """Return the hashes of the most frequent keys. Any other key has few rows, or under 1/MAX_HOT_KEYS of the total."""
    sample = rows.selectExpr(f"{key_hash} AS hash").sample(
        _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, seed=0
    )
    hot_key_counts = (
        sample.groupBy("hash").count().where(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    return [
        row["hash"] for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
