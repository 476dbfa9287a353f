"""Tests that high-cardinality aggregations scale their task count with row count, regardless of size in bytes."""

from __future__ import annotations

import re

import pytest

from quayside import sizes
from quayside.operators.constraints import find_key_violations
from quayside.reports.baskets import find_copurchased_products
from quayside.schemas import CUSTOMERS, ORDERS
from tests.support import executed_plan, collect_sorted_rows, written_plans


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 1_000)


def min_shuffle_partitions(plans, keys):
    return min(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({keys}, (\d+)\)",
                re.sub(r"#\d+L?", "", "".join(plans)),
            ),
        )
    )


def test_size_tasks_for_rows_restores_session_settings(spark):
    original_settings = spark.conf.getAll
    with sizes.size_tasks_for_rows(spark, 50_000):
        assert spark.conf.getAll != original_settings
    assert spark.conf.getAll == original_settings


def test_key_validation_scales_shuffle_partitions_with_key_count(spark):
    customers_df = spark.range(30_000).selectExpr("greatest(id, 1) AS customer_id")
    orders_df = spark.range(3).selectExpr("id AS order_id", "id AS customer_id")
    with written_plans() as plans:
        violations_df = find_key_violations(
            {CUSTOMERS: customers_df, ORDERS: orders_df}
        )
    assert (
        min_shuffle_partitions([*plans, executed_plan(violations_df)], "customer_id")
        >= 30
    )
    assert collect_sorted_rows(violations_df) == [
        ("customers", "customer_id", 1, "DUPLICATE_KEY", 2),
        ("retail_orders", "customer_id", 0, "ORPHAN", 1),
    ]
