"""DuckDB reference queries for the streaming tasks' output tables after a feed has been consumed."""

from __future__ import annotations

from quayside.plans.operations_sql import READINGS
from quayside.plans.shared_sql import ORDER_LINES, customer_status_sql, order_state_sql
from quayside.plans.tables_sql import CUSTOMERS_INSERT

LOGGED_CHANGES = """
SELECT customer_id, first_name, last_name, email, change_action AS change_type FROM customer_changes
"""

LOGGED_CHANGES_BY_RUN = """
SELECT customer_id, first_name, last_name, email, change_action AS change_type,
       if(published_at < '2025-02-01', 1, 3) AS run_no
FROM customer_changes
"""

VALIDATED_CHANGES = f"""
SELECT DISTINCT change_id, customer_id, email, {customer_status_sql("c")} AS validation_status
FROM customer_changes c WHERE change_action = 'INSERT'
"""

HOURLY_CHANGES = """
SELECT date_trunc('hour', changed_at) AS window_start,
       count(*) FILTER (change_action = 'INSERT' AND NOT is_update) AS inserts,
       count(*) FILTER (change_action = 'INSERT' AND is_update) AS updates,
       count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS deletes,
       count(*) AS feed_rows,
       count(*) FILTER (published_at > changed_at + INTERVAL 1 HOUR) AS late_rows
FROM (SELECT DISTINCT * FROM customer_changes) GROUP BY ALL
"""

CURRENT_ORDERS = f"SELECT * FROM {order_state_sql()}"

QUOTA_STATES = f"""
SELECT warehouse_name, usage_month, count(*) AS readings, max(used_at) AS last_used_at,
       sum(credits)::DECIMAL(20,2) AS credits_used,
       CASE WHEN credits_used >= 5 THEN 'SUSPEND' WHEN credits_used >= 3.75 THEN 'NOTIFY' ELSE 'OK' END AS quota_state
FROM {READINGS} GROUP BY warehouse_name, usage_month
"""

LOGGED_CUSTOMER_WRITES = f"""
WITH inserted AS ({CUSTOMERS_INSERT}),
everyone AS (SELECT *, trim(email, ' ') AS trimmed FROM (FROM customers UNION ALL BY NAME FROM inserted)),
logged (write_no, customer_id, logged_email, change_type) AS (
    SELECT 1, customer_id, email, 'INSERT' FROM inserted
    UNION ALL
    SELECT 2, customer_id, unnest([email, trimmed]), unnest(['DELETE', 'INSERT']) FROM everyone WHERE email <> trimmed
    UNION ALL
    SELECT 3, customer_id, unnest([trimmed, NULL]), unnest(['DELETE', 'INSERT']) FROM everyone WHERE '@' NOT IN email)
SELECT write_no, customer_id, first_name, last_name, logged_email AS email, change_type,
       if(write_no = 3, 2, 1) AS run_no
FROM logged JOIN everyone USING (customer_id)
"""

REVENUE_BY_MONTH_AND_STATUS = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, status, count(DISTINCT order_id) AS num_orders,
       coalesce(sum(line_total), 0)::DECIMAL(20,2) AS revenue
FROM {order_state_sql()} LEFT JOIN {ORDER_LINES} USING (order_id) GROUP BY ALL
"""
