"""Tests for inserts, updates and merges against a table spec, and for reports on a small retail dataset built with them."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from quayside.operators.constraints import find_key_violations
from quayside.schemas import CUSTOMERS, ORDERS, RETAIL_TABLES
from tests.support import make_df, collect_sorted_rows

DAY = date(2024, 5, 5)


def make_order_line(order_id, product_id, quantity, price):
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": Decimal(price),
    }


def test_key_validation_counts_duplicate_null_and_orphan_keys(spark):
    customers_df = make_df(spark, "customer_id bigint", [(1,), (1,), (None,), (2,)])
    orders_df = make_df(
        spark,
        "order_id bigint, customer_id bigint",
        [(1, 1), (2, 9), (3, 9), (4, None)],
    )
    assert collect_sorted_rows(
        find_key_violations({CUSTOMERS: customers_df, ORDERS: orders_df})
    ) == [
        ("customers", "customer_id", None, "NULL_KEY", 1),
        ("customers", "customer_id", 1, "DUPLICATE_KEY", 2),
        ("retail_orders", "customer_id", 9, "ORPHAN", 2),
    ]
