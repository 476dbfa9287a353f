"""Reports on queries, warehouses and credit usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.inputs import restore_stage
from quayside.reports import credits, statements, warehouses
from quayside.schemas import CREDIT_USAGE, QUERY_HISTORY
from quayside.sources import event_logs
from quayside.sources.tables import read_table


def query_history_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the query history from archived Spark event logs.

    Returns one row per log file and started query, with its status, runtime and the bytes read by its stages.
    A query with no end event is RUNNING. The application name is used as the warehouse name.
    """
    return event_logs.query_history(restore_stage(spark, data_dir, "engine_logs"))


def recent_queries(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most recent queries of any status, newest first.

    Runtimes are in seconds and scanned data is in MiB. Ties on start time are broken by descending query ID.
    """
    return statements.get_recent_queries(
        read_table(spark, data_dir, QUERY_HISTORY), count
    )


def slowest_queries(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the slowest successful queries as candidates for tuning.

    Each execution is ranked separately, and null runtimes sort last.
    """
    return statements.get_slowest_queries(
        read_table(spark, data_dir, QUERY_HISTORY), count
    )


def query_shape_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cost of successful queries by fingerprint, since cheap but frequent queries add up.

    The fingerprint is the lowercased query text with whitespace normalized and each literal or list of literals
    replaced by ``?``. Each row includes an example query ID.
    """
    return statements.compute_costs_by_fingerprint(
        read_table(spark, data_dir, QUERY_HISTORY)
    )


def query_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate runtime percentiles of successful queries per warehouse.

    The count and maximum are exact. The 50th, 95th and 99th percentiles are approximate, but are always
    observed values.
    """
    return statements.estimate_runtime_percentiles(
        read_table(spark, data_dir, QUERY_HISTORY)
    )


def slow_query_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful queries that took over ten times the runtime predicted from their bytes scanned.

    Fits a power law of runtime on bytes scanned for each warehouse with at least ten eligible queries of varying
    scan size. Returns one row per query in the fit, with its expected runtime and slowdown factor.
    """
    return statements.flag_slow_outliers(read_table(spark, data_dir, QUERY_HISTORY))


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transitive table lineage from the query history, to show which tables a bad load would affect.

    Returns one row per source table and downstream table (excluding the source itself), with the minimum number
    of hops between them. Paths may be of any length and may contain cycles.
    """
    return statements.build_table_lineage(read_table(spark, data_dir, QUERY_HISTORY))


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report read and write counts and last access times per table, to find tables written but not read.

    Table names are parsed from the text of successful queries. Each query counts once per table and access type.
    INSERT, COPY INTO, CREATE TABLE, MERGE, UPDATE, DELETE and TRUNCATE count as writes to their target. Stages,
    literals and comments are ignored.
    """
    return statements.summarize_table_usage(read_table(spark, data_dir, QUERY_HISTORY))


def warehouse_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily query load and credit usage per warehouse.

    Queries are attributed to their start date, and meter readings are deduplicated. On days with only queries or
    only readings, the missing metrics are zero.
    """
    return warehouses.compute_daily_load(
        read_table(spark, data_dir, QUERY_HISTORY),
        read_table(spark, data_dir, CREDIT_USAGE),
    )


def warehouse_uptime_spells(
    spark: SparkSession, data_dir: str, idle_seconds: int = 60
) -> DataFrame:
    """Reconstruct each warehouse's uptime periods, assuming an auto-suspend timeout of ``idle_seconds``.

    Returns one row per period, with its duration split into busy and idle time. Overlapping query time counts
    once as busy, and the timeout before suspension counts as idle.
    """
    return warehouses.compute_uptime_periods(
        read_table(spark, data_dir, QUERY_HISTORY), timedelta(seconds=idle_seconds)
    )


def auto_suspend_options(
    spark: SparkSession,
    data_dir: str,
    idle_seconds: tuple[int, ...] = (30, 60, 300, 600),
) -> DataFrame:
    """Compare auto-suspend timeouts for each warehouse.

    Returns one row per warehouse and timeout, with the simulated resume count and idle time.
    """
    return warehouses.simulate_auto_suspend(
        read_table(spark, data_dir, QUERY_HISTORY), idle_seconds
    )


def warehouse_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak query concurrency per warehouse and day, and when the peak was first reached.

    This is the load the warehouse must be sized for. Queries still running from earlier days are included. End
    times are exclusive.
    """
    return warehouses.compute_peak_concurrency(
        read_table(spark, data_dir, QUERY_HISTORY)
    )


def quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the meter readings where each warehouse reached 75% (NOTIFY) and 100% (SUSPEND) of its monthly quota.

    Readings are deduplicated and accumulated in time order. Each alert is raised at most once a month, even if
    a later correction lowers the running total.
    """
    return credits.find_quota_alerts(read_table(spark, data_dir, CREDIT_USAGE))


def queries_past_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the queries that quota enforcement would have blocked.

    Returns one row per warehouse and month in which the quota was exhausted, with the count and total runtime of
    the queries that started later that month.
    """
    usage = read_table(spark, data_dir, CREDIT_USAGE)
    history = read_table(spark, data_dir, QUERY_HISTORY)
    return credits.summarize_queries_past_quota(usage, history)


def query_credit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate credits to individual queries for chargeback.

    A warehouse's daily credits are split among the queries that started that day, in proportion to runtime.
    Credits remain unallocated on days when no query has a positive runtime.
    """
    return credits.allocate_query_credits(
        read_table(spark, data_dir, QUERY_HISTORY),
        read_table(spark, data_dir, CREDIT_USAGE),
    )


def credit_usage_forecast(
    spark: SparkSession, data_dir: str, days_ahead: int = 30
) -> DataFrame:
    """Forecast credit usage to identify warehouses at risk of reaching their quota.

    Fits a linear trend to each warehouse's daily credits, treating days without readings as zero, and
    extrapolates it ``days_ahead`` days, clamped at zero. ``quota_share`` is the ratio of the forecast to the
    monthly quota.
    """
    return credits.forecast_usage(read_table(spark, data_dir, CREDIT_USAGE), days_ahead)
