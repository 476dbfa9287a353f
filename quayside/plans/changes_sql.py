"""DuckDB SQL for the expected results of the history and change feed jobs."""

from __future__ import annotations

from quayside.plans.shared_sql import (
    LATEST_CHANGE_FIRST,
    customer_state_sql,
    order_state_sql,
)
from quayside.plans.tables_sql import CUSTOMERS_INSERT

_VALUE_COLUMNS = "first_name, last_name, email, signup_date"
_ORDERS_AT_CLONE_TIME = order_state_sql("changed_at <= '2025-02-15'")


def _snapshot_diff_sql(old_snapshot: str, new_snapshot: str) -> str:
    return f"""
        WITH old_rows AS (SELECT customer_id, {_VALUE_COLUMNS} FROM {old_snapshot}),
             new_rows AS (SELECT customer_id, {_VALUE_COLUMNS} FROM {new_snapshot})
        SELECT *, 'DELETE' AS change_action, customer_id IN (SELECT customer_id FROM new_rows) AS is_update
        FROM (FROM old_rows EXCEPT FROM new_rows)
        UNION ALL
        SELECT *, 'INSERT', customer_id IN (SELECT customer_id FROM old_rows)
        FROM (FROM new_rows EXCEPT FROM old_rows)"""


ORDERS_UPDATE_LOOK_BACK = """
SELECT order_id, customer_id, order_date,
       CASE WHEN status = 'PLACED' AND order_date < '2024-12-01' THEN 'CANCELLED' ELSE status END AS status_now,
       status AS status_before
FROM retail_orders
"""

ORDERS_AS_OF = f"SELECT * EXCLUDE (last_version) FROM {_ORDERS_AT_CLONE_TIME}"

ORDERS_CLONE_DIVERGE = f"""
SELECT order_id, s.order_id IS NOT NULL AS in_source, c.order_id IS NOT NULL AS in_clone, s.status AS source_status,
       CASE WHEN c.status = 'CANCELLED' THEN 'REFUNDED' ELSE c.status END AS clone_status
FROM {order_state_sql()} s FULL JOIN {_ORDERS_AT_CLONE_TIME} c USING (order_id)
"""

ORDERS_UNDO_WINDOW = f"""
WITH affected AS (
    SELECT order_id, bool_or(changed_at >= '2025-03-10 09:00:01') AS conflict FROM order_changes GROUP BY order_id
    HAVING bool_or(changed_at >= '2025-03-10 09:00:00' AND changed_at < '2025-03-10 09:00:01'))
SELECT order_id, 'CONFLICT' AS outcome, customer_id, order_date, status
FROM affected LEFT JOIN {order_state_sql()} USING (order_id) WHERE conflict
UNION ALL
SELECT order_id, if(earlier.order_id IS NULL, 'REMOVED', 'RESTORED'), customer_id, order_date, status
FROM affected LEFT JOIN {order_state_sql("changed_at < '2025-03-10 09:00:00'")} earlier USING (order_id) WHERE NOT conflict
"""

CUSTOMERS_UPDATE_FEED = _snapshot_diff_sql(
    "customers", "(SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM customers)"
)

CUSTOMERS_INSERT_FEED = (
    f"SELECT *, 'INSERT' AS change_action, false AS is_update FROM ({CUSTOMERS_INSERT})"
)

CUSTOMER_NET_CHANGES = _snapshot_diff_sql(
    customer_state_sql("changed_at <= '2025-02-01'"),
    customer_state_sql("changed_at <= '2025-03-01'"),
)

CUSTOMERS_MERGE_CHANGES = f"SELECT * FROM {customer_state_sql()}"

CUSTOMERS_VERSION_HISTORY = f"""
WITH steps AS (
    SELECT *, 'INSERT' AS change_action FROM customers
    UNION ALL BY NAME
    SELECT * FROM customer_changes
    QUALIFY row_number() OVER (PARTITION BY customer_id, commit_version ORDER BY {LATEST_CHANGE_FIRST}) = 1)
SELECT customer_id, count(*) FILTER (change_action = 'INSERT') OVER timeline AS version_no, {_VALUE_COLUMNS},
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM steps
WINDOW timeline AS (PARTITION BY customer_id ORDER BY commit_version NULLS FIRST)
QUALIFY change_action = 'INSERT'
"""

ORDERS_CUSTOMER_AT_PLACEMENT = f"""
WITH placements AS (
    SELECT DISTINCT change_id AS placement, order_id, customer_id, changed_at AS placed_at
    FROM order_changes WHERE change_action = 'INSERT' AND NOT is_update),
steps AS (SELECT *, 'INSERT' AS change_action FROM customers UNION ALL BY NAME FROM customer_changes)
SELECT placement AS change_id, order_id, customer_id, placed_at, found AS customer_found,
       if(found, last_name, NULL) AS last_name, if(found, email, NULL) AS email
FROM (SELECT p.*, last_name, email, coalesce(change_action = 'INSERT', false) AS found
      FROM placements p
      LEFT JOIN steps s ON s.customer_id = p.customer_id AND coalesce(changed_at <= placed_at, true)
      QUALIFY row_number() OVER (PARTITION BY placement ORDER BY {LATEST_CHANGE_FIRST}) = 1)
"""

ORDER_STATUS_TRANSITIONS = """
WITH sides AS (
    FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id, commit_version, change_action ORDER BY change_id DESC) = 1)
SELECT d.status AS from_status, i.status AS to_status, count(*) AS transitions, count(DISTINCT order_id) AS num_orders,
       avg(i.changed_at::DATE - i.order_date) AS avg_age_days
FROM sides d JOIN sides i USING (order_id, commit_version)
WHERE d.change_action = 'DELETE' AND i.change_action = 'INSERT'
GROUP BY ALL
"""

ORDER_STATUS_DAILY_COUNTS = f"""
WITH steps AS (SELECT *, 'INSERT' AS change_action FROM retail_orders UNION ALL BY NAME FROM order_changes),
days AS (SELECT DATE '2025-01-01' + day::INT AS as_of_date FROM range(90) numbers(day))
SELECT as_of_date, status, count(*) AS num_orders
FROM (SELECT * FROM days JOIN steps ON coalesce(changed_at::DATE, DATE '2025-01-01') <= as_of_date
      QUALIFY row_number() OVER (PARTITION BY as_of_date, order_id ORDER BY {LATEST_CHANGE_FIRST}) = 1)
WHERE change_action = 'INSERT'
GROUP BY ALL
"""

CHANGE_FEED_CHECK = f"""
WITH changes AS (SELECT *, count(*) AS copies FROM customer_changes GROUP BY ALL),
replayed AS (
    SELECT *, coalesce(lag(change_action) OVER timeline = 'INSERT', false) AS present,
           lag(struct_pack({_VALUE_COLUMNS})) OVER timeline IS DISTINCT FROM struct_pack({_VALUE_COLUMNS}) AS differs
    FROM (SELECT *, 'INSERT' AS change_action FROM customers UNION ALL BY NAME FROM changes)
    WINDOW timeline AS (
        PARTITION BY customer_id ORDER BY commit_version NULLS FIRST, change_action = 'INSERT', change_id))
SELECT * FROM (
    SELECT change_id, unnest([
        CASE WHEN copies > 1 THEN 'REDELIVERED' END,
        CASE WHEN published_at > changed_at + INTERVAL 1 HOUR THEN 'LATE' END,
        CASE WHEN is_update AND NOT EXISTS (
            FROM changes o WHERE o.customer_id = r.customer_id AND o.commit_version = r.commit_version
                             AND o.change_action <> r.change_action) THEN 'HALF_UPDATE' END,
        CASE WHEN change_action = 'INSERT' AND present THEN 'DOUBLE_INSERT' END,
        CASE WHEN change_action = 'DELETE' AND NOT present THEN 'MISSING_ROW' END,
        CASE WHEN change_action = 'DELETE' AND present AND differs THEN 'STALE_DELETE' END]) AS problem, customer_id
    FROM replayed r WHERE change_id IS NOT NULL)
WHERE problem IS NOT NULL
"""

COMPACTED_ORDER_HISTORY = """
SELECT order_id, change_id, customer_id, order_date, status, change_action, commit_version, changed_at
FROM (SELECT DISTINCT * FROM order_changes UNION ALL BY NAME SELECT *, 'INSERT' AS change_action FROM retail_orders)
QUALIFY changed_at > '2025-03-01' OR 1 = row_number() OVER (
    PARTITION BY order_id, coalesce(changed_at > '2025-03-01', false)
    ORDER BY commit_version DESC NULLS LAST, change_action = 'INSERT' DESC, change_id DESC)
"""
