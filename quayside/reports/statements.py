"""Query history reports: tuning candidates, table lineage and table usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    exp,
    explode,
    expr,
    log,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from quayside.functions.evaluation import with_pushdown_barrier
from quayside.functions.statements import (
    sanitize_statement,
    may_write_table,
    normalize_statement,
    fingerprint_statement,
    extract_modified_table,
    extract_target_table,
    extract_input_tables,
    extract_source_tables,
)
from quayside.operators.graphs import shortest_paths
from quayside.operators.joins import lookup_join
from quayside.sizes import with_size_statistics

SUCCESS_CONDITION = "execution_status = 'SUCCESS'"


def elapsed_seconds(milliseconds: Column) -> Column:
    """Convert elapsed time from milliseconds to seconds."""
    return (milliseconds / 1000).alias("elapsed_seconds")


def mb_scanned(num_bytes: Column) -> Column:
    """Convert bytes scanned to MiB."""
    return (num_bytes / 2**20).alias("mb_scanned")


def _costs() -> list[Column]:
    return [
        elapsed_seconds(col("total_elapsed_time")),
        mb_scanned(col("bytes_scanned")),
    ]


def get_recent_queries(history: DataFrame, limit: int) -> DataFrame:
    """Return the most recent queries of any status, newest first."""
    latest = history.orderBy(desc("start_time"), desc("query_id")).limit(limit)
    return latest.select(
        "query_id",
        "query_text",
        "execution_status",
        *_costs(),
        "warehouse_name",
        "start_time",
    )


def get_slowest_queries(history: DataFrame, limit: int) -> DataFrame:
    """Return the longest-running successful queries, slowest first."""
    ranked = history.where(SUCCESS_CONDITION).orderBy(
        desc_nulls_last("total_elapsed_time"), desc("query_id")
    )
    return ranked.limit(limit).select("query_id", "query_text", *_costs())


def compute_costs_by_fingerprint(history: DataFrame) -> DataFrame:
    """Aggregate run count, runtime and bytes scanned across successful queries that differ only in their literals."""
    return (
        history.where(f"{SUCCESS_CONDITION} AND query_text IS NOT NULL")
        .groupBy(fingerprint_statement(col("query_text")).alias("query_shape"))
        .agg(
            count("*").alias("runs"),
            F.min("query_id").alias("example_query_id"),
            F.sum("total_elapsed_time").alias("total_ms"),
            F.max("total_elapsed_time").alias("max_ms"),
            F.sum("bytes_scanned").alias("total_bytes"),
        )
    )


def estimate_runtime_percentiles(
    history: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 runtimes of successful queries per warehouse, using mergeable sketches."""
    return (
        history.where(
            f"{SUCCESS_CONDITION} AND warehouse_name IS NOT NULL AND total_elapsed_time IS NOT NULL"
        )
        .groupBy("warehouse_name")
        .agg(
            count("*").alias("num_queries"),
            F.max("total_elapsed_time").alias("max_ms"),
            percentile_approx(
                "total_elapsed_time", [0.5, 0.95, 0.99], round(1 / rank_error)
            ).alias("at"),
        )
        .selectExpr(
            "warehouse_name",
            "num_queries",
            "max_ms",
            "at[0] AS p50_ms",
            "at[1] AS p95_ms",
            "at[2] AS p99_ms",
        )
    )


def flag_slow_outliers(
    history: DataFrame, min_queries: int = 10, max_slowdown: float = 10
) -> DataFrame:
    """Flag queries that take more than ``max_slowdown`` times their expected runtime.

    Expected runtime comes from a per-warehouse power-law fit of runtime against bytes scanned.
    """
    eligible_queries = history.where(
        f"{SUCCESS_CONDITION} AND warehouse_name IS NOT NULL AND total_elapsed_time > 0 AND bytes_scanned > 0"
    ).select("query_id", "warehouse_name", "total_elapsed_time", "bytes_scanned")
    log_time = log("total_elapsed_time")
    log_bytes = log("bytes_scanned")
    has_variance = F.min("bytes_scanned") < F.max("bytes_scanned")
    fits = eligible_queries.groupBy("warehouse_name").agg(
        regr_slope(log_time, log_bytes).alias("slope"),
        regr_intercept(log_time, log_bytes).alias("intercept"),
        ((count("*") >= min_queries) & has_variance).alias("fitted"),
    )
    expected_ms = exp(col("intercept") + col("slope") * log_bytes)
    slowdown = try_divide("total_elapsed_time", expected_ms)
    return lookup_join(
        eligible_queries, with_size_statistics(fits.where("fitted")), "warehouse_name"
    ).select(
        "query_id",
        "warehouse_name",
        "slope",
        expected_ms.alias("expected_ms"),
        slowdown.alias("slowdown"),
        (slowdown > max_slowdown).alias("is_outlier"),
    )


def build_table_lineage(history: DataFrame) -> DataFrame:
    """Return direct and transitive table dependencies, with the shortest path length as ``hops``."""
    query_text = col("query_text")
    normalized_sql = col("words")
    candidates = history.where(SUCCESS_CONDITION).where(may_write_table(query_text))
    queries = candidates.select(
        with_pushdown_barrier(normalize_statement(query_text)).alias("words")
    )
    edges = queries.select(
        extract_target_table(normalized_sql).alias("target"),
        explode(extract_source_tables(normalized_sql)).alias("source"),
    )
    return shortest_paths(edges).toDF("source_table", "target_table", "hops")


def summarize_table_usage(history: DataFrame) -> DataFrame:
    """Return read and write counts and their latest timestamps for each table referenced by successful queries.

    ``unread_since_write`` flags tables that have not been read since their last write.
    """
    sanitized_sql = col("words")
    queries = history.where(SUCCESS_CONDITION).withColumn(
        "words", with_pushdown_barrier(sanitize_statement(col("query_text")))
    )
    target_and_inputs = concat(
        array(extract_modified_table(sanitized_sql)),
        extract_input_tables(sanitized_sql),
    )
    accesses = queries.select(
        "start_time", posexplode(target_and_inputs).alias("place", "table_name")
    )
    is_write = col("place") == 0
    start_time = col("start_time")
    usage = (
        accesses.where("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(
            count_if(~is_write).alias("reads"),
            count_if(is_write).alias("writes"),
            F.max(when(~is_write, start_time)).alias("last_read_at"),
            F.max(when(is_write, start_time)).alias("last_written_at"),
        )
    )
    is_unread = expr("writes > 0 AND (reads = 0 OR last_read_at <= last_written_at)")
    return usage.withColumn("unread_since_write", is_unread)
