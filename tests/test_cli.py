"""Tests for the command-line interface."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayside.cli import main
from quayside.plans.catalog import JOBS, parse_job_arguments, get_job_defaults
from quayside.schemas import CREDIT_USAGE, CUSTOMER_CHANGES, ORDER_CHANGES
from quayside.sources.tables import read_table, table_location
from tests.support import collect_sorted_rows, write_files


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    assert "order_totals" in JOBS


def test_printed_job_defaults_round_trip_as_arguments(capsys):
    for name, job in JOBS.items():
        main(["jobs", name])
        assignments = [
            line.strip()
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("  ")
        ]
        assert parse_job_arguments(job, assignments) == get_job_defaults(job)


def test_run_command_writes_full_result(spark, data_dir, tmp_path):
    main(["run", "order_totals", data_dir, "--output", str(tmp_path / "totals")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "totals"))
    ) == collect_sorted_rows(JOBS["order_totals"](spark, data_dir))


def test_rolling_event_logs_populate_usage_reports(spark, tmp_path):
    # Synthetic rolling log: a query starts in one part file and has two end events in later ones.
    parts = {1: ("Start", 1000), 9: ("End", 3500), 10: ("End", 9000)}
    files = {
        f"app/events_{part_number}_app": json.dumps(
            {"Event": f"SQLExecution{event_type}", "executionId": 0, "time": time}
        )
        for part_number, (event_type, time) in parts.items()
    }
    history_path = table_location(str(tmp_path), "query_history")
    main(
        [
            "event-logs",
            write_files(tmp_path / "logs", files),
            "--rolling",
            "--output",
            history_path,
        ]
    )
    assert collect_sorted_rows(
        JOBS["slowest_queries"](spark, str(tmp_path)).select("elapsed_seconds")
    ) == [(2.5,)]


@pytest.mark.parametrize(
    ("job", "assignment", "value"),
    [
        ("orders_as_of", "offset_seconds=-3600", -3600),
        ("orders_as_of", "now=2025-03-01T12:00", datetime(2025, 3, 1, 12)),
        ("order_cancel_risk", "train_before=2024-06-01", date(2024, 6, 1)),
        ("order_items_reprice", "price_factor=0.85", Decimal("0.85")),
        ("auto_suspend_options", "idle_seconds=5,10", (5, 10)),
        ("contacts_csv_load", "database=s3a://bucket/day=1", "s3a://bucket/day=1"),
    ],
)
def test_job_argument_is_cast_to_type_of_default(job, assignment, value):
    assert parse_job_arguments(JOBS[job], [assignment]) == {
        assignment.partition("=")[0]: value
    }


@pytest.mark.parametrize(
    "assignment", ["factor=1", "price_factor", "price_factor=half"]
)
def test_invalid_job_argument_exits_before_job_runs(assignment):
    with pytest.raises(SystemExit, match="price_factor"):
        main(["run", "order_items_reprice", "nowhere", assignment])
