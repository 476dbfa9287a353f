"""Utilization reports for warehouses (compute clusters).

Queries may be heavily skewed toward one shared warehouse, so timelines are processed in range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    negative,
    struct,
    when,
)

from quayside.functions.money import zero_if_null
from quayside.functions.times import epoch_micros, from_epoch_micros
from quayside.operators.ordered import (
    WindowMeasure,
    SlicedOrder,
    running_max,
    running_sum,
)
from quayside.reports.credits import (
    WAREHOUSE_DAY,
    compute_daily_credits,
    with_usage_date,
)
from quayside.reports.statements import elapsed_seconds, mb_scanned
from quayside.sizes import with_size_statistics


def compute_daily_load(history: DataFrame, credit_usage: DataFrame) -> DataFrame:
    """Aggregate query count, failures, runtime, data scanned and credits by warehouse and day."""
    query_stats = (
        with_usage_date(history)
        .groupBy(*WAREHOUSE_DAY)
        .agg(
            count("*").alias("num_queries"),
            count_if(col("execution_status") == "FAILED").alias("failed_queries"),
            elapsed_seconds(F.sum("total_elapsed_time")),
            mb_scanned(F.sum("bytes_scanned")),
        )
    )
    daily_load = query_stats.join(
        compute_daily_credits(credit_usage), list(WAREHOUSE_DAY), "full"
    )
    return daily_load.withColumn("credits", zero_if_null("credits")).fillna(0)


def compute_uptime_periods(history: DataFrame, suspend_after: timedelta) -> DataFrame:
    """Sessionize queries into uptime periods, assuming each warehouse suspends after idling for ``suspend_after``."""
    timeout_micros = suspend_after // timedelta(microseconds=1)
    start = col("start")
    end = col("end")
    busy_until = col("busy_until")
    is_resume = busy_until.isNull() | (start > busy_until + timeout_micros)
    sessionized = _build_timeline(
        history, {"resumed": running_max(when(is_resume, start))}
    )
    added_busy_micros = greatest(end - greatest(start, busy_until), lit(0))
    periods = sessionized.groupBy("warehouse_name", "resumed").agg(
        (F.max(end) + timeout_micros).alias("suspended"),
        F.sum("queries").alias("num_queries"),
        F.sum(added_busy_micros).alias("busy"),
    )
    return periods.select(
        "warehouse_name",
        from_epoch_micros(col("resumed")).alias("resumed_at"),
        from_epoch_micros(col("suspended")).alias("suspended_at"),
        "num_queries",
        expr("busy div 1000").alias("busy_ms"),
        expr("(suspended - resumed) div 1000 - busy div 1000").alias("idle_ms"),
    )


def simulate_auto_suspend(history: DataFrame, idle_seconds: Sequence[int]) -> DataFrame:
    """Simulate the resume count and total idle time for each warehouse and idle timeout.

    A shorter timeout reduces idle time but causes more resumes. Both metrics derive from the gaps between
    queries, so the timeline is scanned once regardless of how many timeouts are compared.
    """
    gaps = (
        _build_timeline(history)
        .selectExpr("warehouse_name", "start - busy_until AS gap")
        .where("gap IS NULL OR gap > 0")
    )
    gaps_with_timeouts = gaps.withColumn(
        "idle_seconds", explode(lit(sorted(set(idle_seconds))))
    )
    # The first query has a null gap, which is used to represent the unbounded gap after the last query.
    gap = col("gap")
    timeout_micros = col("idle_seconds").cast("bigint") * 1_000_000
    scenarios = gaps_with_timeouts.groupBy("warehouse_name", "idle_seconds").agg(
        count_if(gap.isNull() | (gap > timeout_micros)).alias("resumes"),
        F.sum(least(gap, timeout_micros)).alias("idle"),
    )
    return scenarios.selectExpr(
        "warehouse_name", "idle_seconds", "resumes", "idle div 1000 AS idle_ms"
    )


def compute_peak_concurrency(history: DataFrame) -> DataFrame:
    """Return peak query concurrency and the time it was first reached, per warehouse and day."""
    deltas = _get_query_intervals(history.where("total_elapsed_time > 0")).selectExpr(
        "warehouse_name", "stack(2, start, 1, end, -1) AS (instant, step)"
    )
    net_deltas = deltas.groupBy("warehouse_name", "instant").agg(
        F.sum("step").alias("net_step"), (F.max("step") > 0).alias("is_start")
    )
    concurrency = SlicedOrder(deltas, ["warehouse_name"], ["instant"]).scan(
        net_deltas, {"running": running_sum(col("net_step"))}
    )
    event_time = from_epoch_micros(col("instant"))
    return (
        concurrency.where("is_start")
        .groupBy("warehouse_name", event_time.cast("date").alias("usage_date"))
        .agg(
            F.max("running").alias("peak_queries"),
            max_by(event_time, struct("running", negative("instant"))).alias("peak_at"),
        )
    )


def _build_timeline(
    history: DataFrame, *extra_measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Return one row per warehouse and ``start``, with the latest end time of all earlier queries as ``busy_until``."""
    intervals = _get_query_intervals(history.where("total_elapsed_time >= 0"))
    by_start = intervals.groupBy("warehouse_name", "start")
    starts = with_size_statistics(
        by_start.agg(F.max("end").alias("end"), count("*").alias("queries"))
    )
    busy_until = running_max(col("end"), include_current=False)
    return SlicedOrder(starts, ["warehouse_name"], ["start"]).scan(
        starts, {"busy_until": busy_until}, *extra_measures
    )


def _get_query_intervals(history: DataFrame) -> DataFrame:
    """Return each query's ``start`` and ``end`` in epoch microseconds."""
    start = epoch_micros(col("start_time"))
    end = start + col("total_elapsed_time") * 1000
    return history.where("warehouse_name IS NOT NULL").select(
        "warehouse_name", start.alias("start"), end.alias("end")
    )
