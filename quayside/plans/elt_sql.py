"""DuckDB SQL for the expected contents of the retail tables after a full ELT run."""

from __future__ import annotations

from quayside.plans.shared_sql import ORDER_LINES, customer_state_sql, order_state_sql
from quayside.plans.tables_sql import (
    CUSTOMERS_INSERT,
    ORDER_ITEMS_INSERT,
    ORDERS_INSERT,
    PRODUCTS_PRICE_MERGE,
)


def _renumber_after_feed_sql(
    new_rows_sql: str, key: str, snapshot: str, feed: str
) -> str:
    max_id_sql = f"(SELECT coalesce(max({key}), 0) FROM (FROM {snapshot} UNION ALL BY NAME FROM {feed}))"
    return f"SELECT * REPLACE ({max_id_sql} + row_number() OVER (ORDER BY {key}) AS {key}) FROM ({new_rows_sql})"


BUILT_CUSTOMERS = f"""
SELECT * EXCLUDE (last_version) FROM {customer_state_sql()}
WHERE (length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100) IS NOT true
UNION ALL {_renumber_after_feed_sql(CUSTOMERS_INSERT, "customer_id", "customers", "customer_changes")}
"""

BUILT_PRODUCTS = f"""
SELECT * EXCLUDE (merge_action) FROM ({PRODUCTS_PRICE_MERGE})
WHERE (length(product_name) > 100 OR length(category) > 50) IS NOT true
"""

BUILT_ORDERS = f"""
SELECT * EXCLUDE (last_version) FROM {order_state_sql()} WHERE (length(status) > 20) IS NOT true
UNION ALL {_renumber_after_feed_sql(ORDERS_INSERT, "order_id", "retail_orders", "order_changes")}
"""

BUILT_ORDER_ITEMS = f"SELECT * FROM {ORDER_LINES} WHERE line_total IS NOT NULL UNION ALL ({ORDER_ITEMS_INSERT})"
