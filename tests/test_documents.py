"""Tests for strict JSON, REST responses and event logs. All documents, including malformed ones, are synthetic."""

from __future__ import annotations

import io
import json
import urllib.request
from datetime import datetime

import pytest
from quayside.operators.loading import load_json_files
from quayside.session import changed_settings
from quayside.sources.event_logs import query_history
from quayside.sources.stage import Stage
from tests.support import collect_sorted_rows, write_files

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 2, 1)


LONG_KEY = "k" * 60_000
# Compact JSON values that exceed a default parser limit or resemble a placeholder, mapped to their types.
EXTREME_VALUES = {
    "1" * 43: "NUMBER",
    "-" + "7" * 1100 + ".5": "NUMBER",
    "1e400": "NUMBER",
    '"\ufdd0#1e400"': "STRING",
    '"a\\"\ufdd0#1"': "STRING",
    "[" * 1100 + "]" * 1100: "ARRAY",
    f'{{"{LONG_KEY}":[1E-999]}}': "OBJECT",
}


def test_parse_query_history_returns_one_row_per_sql_execution(spark, tmp_path):
    def make_event(event_type, **fields):
        return json.dumps({"Event": f"some.prefix.SparkListener{event_type}", **fields})

    def make_job_start(execution_id, *stage_ids):
        return make_event(
            "JobStart",
            **{
                "Stage IDs": stage_ids,
                "Properties": {"spark.sql.execution.id": execution_id},
            },
        )

    def make_task_end(stage_id, bytes_read):
        return make_event(
            "TaskEnd",
            **{
                "Stage ID": stage_id,
                "Task Metrics": {"Input Metrics": {"Bytes Read": bytes_read}},
            },
        )

    named_app_events = [
        *(
            make_event("ApplicationStart", **{"App Name": name})
            for name in ("first", "again")
        ),
        make_event("SQLExecutionStart", executionId=0, description="zero", time=1000),
        make_event("SQLExecutionStart", executionId=0, description="again", time=5),
        make_event("SQLExecutionStart", executionId=1, description="one", time=2000),
        *(
            make_job_start("0", 0, 1),
            make_job_start("0", 1),
            make_job_start("1", 1),
            make_job_start(None, 2),
        ),
        *(
            make_task_end(0, 1),
            make_task_end(1, 10),
            make_task_end(1, 10),
            make_task_end(2, 100),
            make_event("TaskEnd", **{"Stage ID": 0}),
        ),
        make_task_end(0, 1000) + make_task_end(0, 1000),
        make_task_end(0, 1000)[:-1],
        make_event("SQLExecutionEnd", executionId=0, time=1500, errorMessage=""),
        make_event("SQLExecutionEnd", executionId=0, time=1200, errorMessage="again"),
        make_event(
            "SQLExecutionEnd", executionId=1, time=2001, errorMessage="no such table"
        ),
    ]
    unnamed_app_events = [
        named_app_events[2],
        "",
        make_event("SQLExecutionEnd", executionId=0, time=1500)[:-2],
    ]
    stage = Stage(
        spark,
        write_files(
            tmp_path,
            {
                "named": "\n".join(named_app_events),
                "unnamed": "\n".join(unnamed_app_events),
            },
        ),
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 128}):
        assert collect_sorted_rows(query_history(stage)) == [
            (
                "named",
                0,
                "zero",
                "SUCCESS",
                500,
                21,
                "first",
                datetime(1970, 1, 1, 0, 0, 1),
            ),
            (
                "named",
                1,
                "one",
                "FAILED",
                1,
                20,
                "first",
                datetime(1970, 1, 1, 0, 0, 2),
            ),
            (
                "unnamed",
                0,
                "zero",
                "RUNNING",
                None,
                0,
                None,
                datetime(1970, 1, 1, 0, 0, 1),
            ),
        ]
