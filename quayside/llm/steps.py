"""Helpers for chaining the corpus operators' Spark jobs and joining their results back to the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from quayside.functions.evaluation import with_pushdown_barrier
from quayside.operators.joins import lookup_join, salted_join
from quayside.session import changed_settings
from quayside.workspace import temporary_results

#: Document key in intermediate tables. The hash distinguishes rows with a null or duplicate id.
DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

ColumnsBuilder = Callable[[Column], Mapping[str, Column]]


def document_key() -> list[Column]:
    """Build the :data:`DOCUMENT_KEY_COLUMNS` expressions from ``doc_id`` and ``text``."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope a sequence of jobs that materialize tables to shared storage, where they survive executor loss.

    Shuffle files are cleaned up after each job, so disks hold only one step's shuffle data at a time.
    Intermediate tables are deleted on exit. Yields a function that persists a result beyond the block.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with changed_settings(spark, cleanup_conf), temporary_results() as persist_result:
        yield persist_result


def shuffle_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join to ``lookup_df`` without broadcasting it: it has few rows per key but grows with the corpus."""
    # Spark splits a skewed partition only if both join sides are shuffled. A new key column forces that shuffle.
    key = on if isinstance(on, str) else on[0]
    return salted_join(
        df,
        lookup_df.withColumn(key, with_pushdown_barrier(key)).hint("merge"),
        on,
        how,
        keys_like,
    )


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnsBuilder
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from a single expensive expression, ``value``."""
    value_col = _unique_column_name(df, "_value")
    return (
        df.withColumn(value_col, value)
        .withColumns(dict(build_columns(col(value_col))))
        .drop(value_col)
    )


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    lookup_key: str,
    build_columns: ColumnsBuilder,
) -> DataFrame:
    """Left join to ``lookup_df`` on ``key`` and add the columns that ``build_columns`` derives from the match.

    ``build_columns`` receives the matching row as a struct, or null if there is none. Keys may be heavily
    skewed. The lookup table is broadcast if it passes the size check.
    """
    key_col = _unique_column_name(df, "_key")
    match_col = _unique_column_name(df, "_found")
    struct_df = lookup_df.select(
        col(lookup_key).alias(key_col), struct("*").alias(match_col)
    )
    # Alias the input columns to avoid collisions with the join's internal columns.
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    joined_df = lookup_join(
        df.select("*", key).toDF(*aliases, key_col), struct_df, key_col, "left"
    ).select(*aliases, match_col)
    return (
        joined_df.toDF(*df.columns, match_col)
        .withColumns(dict(build_columns(col(match_col))))
        .drop(match_col)
    )


def join_document_findings(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: ColumnsBuilder = lambda result: {},
    where: Callable[[Column], Column] = lambda result: lit(True),
    once: bool = False,
) -> DataFrame:
    """Left join per-document results to ``docs``, filter by ``where`` and add the columns from ``build_columns``.

    ``results_df`` must be unique on :data:`DOCUMENT_KEY_COLUMNS`. Both callbacks receive the matching row as a
    struct, or null. If ``once`` is set, rows are deduplicated by id and text, keeping an arbitrary one. The text
    column is shuffled once, and only if a downstream step reads it.
    """
    key_col = _unique_column_name(docs, "_document")
    match_col = _unique_column_name(docs, "_found")
    struct_df = results_df.select(
        struct(*DOCUMENT_KEY_COLUMNS).alias(key_col), struct("*").alias(match_col)
    )
    joined_df = docs.withColumn(key_col, struct(*document_key())).join(
        struct_df.hint("shuffle_hash"), key_col, "left"
    )
    filtered_df = joined_df.where(where(col(match_col)))
    return (
        (filtered_df.dropDuplicates([key_col]) if once else filtered_df)
        .withColumns(dict(build_columns(col(match_col))))
        .drop(key_col, match_col)
    )


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
