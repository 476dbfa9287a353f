"""Parse Spark event logs into a query history, so the usage reports also work on Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from quayside.functions.times import from_epoch_micros
from quayside.operators.joins import lookup_join
from quayside.sources.json_text import with_parsed
from quayside.sources.stage import Stage
from quayside.workspace import materialize

EVENT_TYPE = """struct<
    Event: string,
    `App Name`: string,
    executionId: bigint,
    description: string,
    time: bigint,
    errorMessage: string,
    `Stage IDs`: array<bigint>,
    Properties: struct<`spark.sql.execution.id`: string>,
    `Stage ID`: bigint,
    `Task Metrics`: struct<`Input Metrics`: struct<`Bytes Read`: bigint>>
>"""

_EVENT_NAME_PATTERN = (
    r"(ApplicationStart|SQLExecutionStart|SQLExecutionEnd|JobStart|TaskEnd)\z"
)


def query_history(
    logs: Stage, pattern: str | None = None, rolling: bool = False
) -> DataFrame:
    """Return one row per SQL execution with a start event in the logs.

    Each application's log is a single file or, with ``rolling``, all files in one directory. Malformed lines,
    such as the truncated last line of an in-progress log, are ignored.
    """
    lines = logs.lines(pattern).withColumn("position", struct("split_start", "row"))
    if rolling:
        part_no = (
            regexp_extract("file_path", r"events_([0-9]+)_[^/]*\z", 1)
            .try_cast("bigint")
            .alias("part_no")
        )
        log_dir = regexp_replace("file_path", r"/?[^/]*\z", "")
        lines = lines.withColumns(
            {"position": struct(part_no, "position"), "file_path": log_dir}
        )
    events = materialize(_aggregate_events(lines))

    def select_events(event_name: str, *columns: str) -> DataFrame:
        return events.where(col("kind") == event_name).selectExpr("file_path", *columns)

    starts = select_events(
        "SQLExecutionStart",
        "execution_id",
        "first.description",
        "first.time AS started",
    )
    ends = select_events("SQLExecutionEnd", "execution_id", "first AS ending")
    app_names = select_events("ApplicationStart", "first.`App Name` AS warehouse_name")
    stages = select_events("JobStart", "execution_id", "stage_id")
    input_metrics = (
        lookup_join(
            stages,
            select_events("TaskEnd", "stage_id", "bytes_read"),
            ["file_path", "stage_id"],
        )
        .groupBy("file_path", "execution_id")
        .agg(F.sum("bytes_read").alias("bytes_read"))
    )

    execution_keys = ["file_path", "execution_id"]
    queries = lookup_join(starts, app_names, "file_path", "left").join(
        ends, execution_keys, "left"
    )
    status = (
        when(isnull("ending"), "RUNNING")
        .when(col("ending.errorMessage") != "", "FAILED")
        .otherwise("SUCCESS")
    )
    return queries.join(input_metrics, execution_keys, "left").select(
        *execution_keys,
        col("description").alias("query_text"),
        status.alias("execution_status"),
        (col("ending.time") - col("started")).alias("total_elapsed_time"),
        coalesce("bytes_read", lit(0)).alias("bytes_scanned"),
        "warehouse_name",
        from_epoch_micros(col("started") * 1000).alias("start_time"),
    )


def with_query_id(history: DataFrame) -> DataFrame:
    """Add the ``query_id`` required by the usage reports. The ID is stable across reads of the same logs."""
    return history.select(xxhash64("file_path", "execution_id").alias("query_id"), "*")


def _aggregate_events(lines: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first occurrence, and sum bytes read per stage in a single pass."""
    parsed = with_parsed(lines, "event", col("line"), EVENT_TYPE, '{"Event":"%s"}')
    event_name = regexp_extract("event.Event", _EVENT_NAME_PATTERN, 1)
    events = parsed.select("file_path", "position", event_name.alias("kind"), "event.*")
    execution_id = """CASE WHEN kind = 'JobStart' THEN try_cast(Properties.`spark.sql.execution.id` AS bigint)
                           WHEN kind LIKE 'SQLExecution%' THEN executionId END"""
    # Other lines yield null and are dropped by explode. A filter would be pushed down and parse the JSON twice.
    stage_ids = """CASE WHEN kind = 'JobStart' THEN `Stage IDs`
                        WHEN kind = 'TaskEnd' THEN array(`Stage ID`)
                        WHEN kind != '' THEN array(CAST(NULL AS bigint)) END"""
    details = struct("App Name", "description", "time", "errorMessage")
    return (
        events.selectExpr(
            "*", f"{execution_id} AS execution_id", f"explode({stage_ids}) AS stage_id"
        )
        .groupBy("file_path", "kind", "execution_id", "stage_id")
        .agg(
            min_by(details, "position").alias("first"),
            F.sum("Task Metrics.Input Metrics.Bytes Read").alias("bytes_read"),
        )
    )
