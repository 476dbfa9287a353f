"""Tests for the query, uptime and credit reports, using timelines small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from quayside.reports.credits import find_quota_alerts, forecast_usage
from quayside.reports.statements import (
    compute_costs_by_fingerprint,
    summarize_table_usage,
)
from quayside.reports.warehouses import (
    compute_peak_concurrency,
    simulate_auto_suspend,
    compute_uptime_periods,
)
from quayside.schemas import CREDIT_USAGE, QUERY_HISTORY
from tests.support import make_df, collect_sorted_rows

MARCH = date(2025, 3, 1)


def at(seconds):
    return datetime(2025, 3, 1) + timedelta(seconds=seconds)


def history(spark, *queries):
    """Build a history of successful queries on one warehouse from (start seconds, duration seconds, text) tuples."""
    rows = [
        (
            query_id,
            query_text,
            "SUCCESS",
            duration_seconds * 1000,
            1,
            "w",
            at(start_seconds),
        )
        for query_id, (start_seconds, duration_seconds, query_text) in enumerate(
            queries
        )
    ]
    return make_df(spark, QUERY_HISTORY.schema, rows)


@pytest.fixture(scope="module")
def bursts(spark):
    """Return a query history in which the warehouse is busy during seconds 0-15, 75-80 and 141-142."""
    return history(
        spark, (0, 10, ""), (5, 10, ""), (10, 1, ""), (75, 5, ""), (141, 1, "")
    )


@pytest.mark.usefixtures("any_size")
def test_idle_gap_equal_to_timeout_does_not_suspend_warehouse(bursts):
    assert collect_sorted_rows(
        compute_uptime_periods(bursts, timedelta(seconds=60))
    ) == [
        ("w", at(0), at(140), 4, 20_000, 120_000),
        ("w", at(141), at(202), 1, 1_000, 60_000),
    ]


@pytest.mark.usefixtures("any_size")
def test_longer_auto_suspend_timeout_reduces_resumes_and_increases_idle_time(bursts):
    assert collect_sorted_rows(simulate_auto_suspend(bursts, [0, 60, 3600])) == [
        ("w", 0, 3, 0),
        ("w", 60, 2, 180_000),
        ("w", 3600, 1, 3_721_000),
    ]


@pytest.mark.usefixtures("any_size")
def test_peak_concurrency_treats_end_time_as_exclusive(bursts):
    assert collect_sorted_rows(compute_peak_concurrency(bursts)) == [
        ("w", MARCH, 2, at(5))
    ]


@pytest.mark.usefixtures("any_size")
def test_quota_alerts_fire_once_per_month_and_deduplicate_readings(spark):
    amounts = ["2.00", "1.75", "-1.00", "2.00", "0.50"]
    readings = [(i, "w", at(i), Decimal(amount)) for i, amount in enumerate(amounts)]
    april_reading = (9, "w", datetime(2025, 4, 1), Decimal(4))
    assert collect_sorted_rows(
        find_quota_alerts(
            make_df(spark, CREDIT_USAGE.schema, [*readings, readings[0], april_reading])
        )
    ) == [
        ("w", MARCH, "NOTIFY", 1, at(1), Decimal("3.75")),
        ("w", MARCH, "SUSPEND", 4, at(4), Decimal("5.25")),
        ("w", date(2025, 4, 1), "NOTIFY", 9, datetime(2025, 4, 1), 4),
    ]


def test_forecast_treats_missing_days_as_zero_and_is_non_negative(spark):
    readings = [
        (1, "falling", at(0), Decimal(6)),
        (2, "rising", at(2 * 86_400), Decimal(6)),
    ]
    assert collect_sorted_rows(
        forecast_usage(make_df(spark, CREDIT_USAGE.schema, readings), days_ahead=2)
    ) == [
        ("falling", 6, -3.0, 0.0, 0.0),
        ("rising", 6, 3.0, 8.0 + 11.0, 19 / 5),
    ]


def test_queries_differing_only_in_literals_share_fingerprint(spark):
    queries = [
        "SELECT a1 FROM t WHERE b IN (1, 2.5) AND c = 'it''s'",
        "select a1\nfrom t where b in (7) and c = ''",
    ]
    assert collect_sorted_rows(
        compute_costs_by_fingerprint(
            history(spark, *[(0, 2, query) for query in queries])
        )
    ) == [("select a1 from t where b in (?) and c = ?", 2, 0, 4000, 2000, 2)]


def test_table_is_flagged_unread_until_read_by_later_query(spark):
    queries = [
        "INSERT INTO Used(x) SELECT x FROM (SELECT * FROM raw) JOIN raw",
        "create table idle clone used;",
        "insert into idle select * from idle",
    ]
    assert collect_sorted_rows(
        summarize_table_usage(
            history(spark, *[(start, 1, query) for start, query in enumerate(queries)])
        )
    ) == [
        ("idle", 1, 2, at(2), at(2), True),
        ("raw", 1, 0, at(0), None, False),
        ("used", 1, 1, at(1), at(0), False),
    ]


def test_table_usage_detects_all_write_types_and_lists_only_tables(spark):
    queries = [
        "COPY INTO loaded FROM @inbound PATTERN = '.* from quoted.*'",
        "COPY INTO @outbound FROM unloaded",
        "COPY INTO loaded FROM 's3://bucket.example/x' PATTERN = 'y'",
        "CREATE TABLE IF NOT EXISTS made AS SELECT EXTRACT(year FROM sold_on) FROM /* from noted */ db.source",
        "DELETE FROM purged WHERE a IS DISTINCT FROM b -- from noted",
        "UPDATE altered SET a = (SELECT max(a) FROM altered)",
        "MERGE INTO merged USING db.source ON true",
        "SELECT 'it''s from quoted' FROM table(generator(1)) JOIN db.source USING (ref)",
    ]
    usage_df = summarize_table_usage(
        history(spark, *[(start, 1, query) for start, query in enumerate(queries)])
    )
    assert collect_sorted_rows(usage_df.select("table_name", "reads", "writes")) == [
        ("altered", 1, 1),
        ("db.source", 3, 0),
        ("loaded", 0, 2),
        ("made", 0, 1),
        ("merged", 0, 1),
        ("purged", 0, 1),
        ("unloaded", 1, 0),
    ]
