"""DuckDB reference queries for the results of the retail table jobs."""

from __future__ import annotations

from collections.abc import Callable

from quayside.plans.shared_sql import (
    LINE_TOTAL,
    ORDER_LINES,
    RETAIL_COLUMNS,
    as_amount,
    as_bigint,
    as_date,
    records,
)

_MAX_LENGTHS = (
    ("customers", "first_name", 50),
    ("customers", "last_name", 50),
    ("customers", "email", 100),
    ("products", "product_name", 100),
    ("products", "category", 50),
    ("retail_orders", "status", 20),
)
_REQUIRED_COLUMNS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    *(
        ("retail_orders", column)
        for column in ("order_id", "customer_id", "order_date")
    ),
    *(("order_items", column) for column in RETAIL_COLUMNS["order_items"]),
)


def _length_check_sql(field: str, max_length: int) -> str:
    return f"coalesce(length({field}), 0) <= {max_length}"


def _next_id_sql(table: str, key: str) -> str:
    return f"(SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY file_path, line_no) AS {key}"


def _rejected_records_sql(
    table: str, stage_name: str, min_fields: int, max_fields: int, reason_cases: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, file_path, line_no, line,
               CASE WHEN len(f) > {max_fields} THEN ['TOO_MANY_FIELDS'] WHEN len(f) < {min_fields} THEN ['TOO_FEW_FIELDS']
                    {reason_cases} END AS reason
        FROM {records(stage_name, ",")}"""


def _cast_failure_sql(field: str, cast_fn: Callable[[str], str], column: str) -> str:
    return f"WHEN {field} IS NOT NULL AND {cast_fn(field)} IS NULL THEN ['BAD_VALUE', '{column}']"


_CUSTOMER_REJECT_REASONS = f"""
    {_cast_failure_sql("f[4]", as_date, "signup_date")}
    WHEN length(f[1]) > 50 THEN ['TOO_LONG', 'first_name']
    WHEN length(f[2]) > 50 THEN ['TOO_LONG', 'last_name']
    WHEN length(f[3]) > 100 THEN ['TOO_LONG', 'email']"""

_ORDER_REJECT_REASONS = f"""
    {_cast_failure_sql("f[1]", as_bigint, "customer_id")}
    {_cast_failure_sql("f[2]", as_date, "order_date")}
    WHEN f[1] IS NULL THEN ['NULL_VALUE', 'customer_id']
    WHEN f[2] IS NULL THEN ['NULL_VALUE', 'order_date']
    WHEN length(f[3]) > 20 THEN ['TOO_LONG', 'status']"""

_LINE_REJECT_REASONS = f"""
    {_cast_failure_sql("f[1]", as_bigint, "order_id")}
    {_cast_failure_sql("f[2]", as_bigint, "product_id")}
    {_cast_failure_sql("f[3]", as_bigint, "quantity")}
    {_cast_failure_sql("f[4]", as_amount, "unit_price")}
    WHEN f[1] IS NULL THEN ['NULL_VALUE', 'order_id']
    WHEN f[2] IS NULL THEN ['NULL_VALUE', 'product_id']
    WHEN f[3] IS NULL THEN ['NULL_VALUE', 'quantity']
    WHEN f[4] IS NULL THEN ['NULL_VALUE', 'unit_price']
    WHEN abs({as_bigint("f[3]")} * ({as_amount("f[4]")})::DECIMAL(19,2)) >= 100000000
        THEN ['OUT_OF_RANGE', 'line_total']"""

_PRICE_REJECT_REASONS = f"""
    {_cast_failure_sql("f[1]", as_bigint, "product_id")}
    {_cast_failure_sql("f[4]", as_amount, "unit_price")}
    WHEN f[1] IS NULL THEN ['NULL_VALUE', 'product_id']
    WHEN length(f[2]) > 100 THEN ['TOO_LONG', 'product_name']
    WHEN length(f[3]) > 50 THEN ['TOO_LONG', 'category']"""

_NEW_ORDER_LINES = f"""(
    SELECT file_path, line_no,
           {as_bigint("f[1]")} AS order_id, {as_bigint("f[2]")} AS product_id,
           {as_bigint("f[3]")} AS quantity, {as_amount("f[4]")} AS unit_price, {LINE_TOTAL} AS line_total
    FROM {records("new_order_items", ",")}
    WHERE len(f) = 4 AND order_id IS NOT NULL AND product_id IS NOT NULL AND line_total IS NOT NULL)"""

COLUMN_CONTRACT_VIOLATIONS = " UNION ".join(
    [
        *(
            f"""SELECT '{table}' AS table_name, {RETAIL_COLUMNS[table][0]} AS row_id, '{column}' AS column_name,
                       'TOO_LONG' AS violation, length({column})::INT AS found_length
                FROM {table} WHERE length({column}) > {max_length}"""
            for table, column, max_length in _MAX_LENGTHS
        ),
        *(
            f"""SELECT '{table}', {RETAIL_COLUMNS[table][0]}, '{column}', 'NULL_VALUE', NULL
                FROM {table} WHERE {column} IS NULL"""
            for table, column in _REQUIRED_COLUMNS
        ),
        """SELECT 'order_items', order_item_id, 'line_total', 'OUT_OF_RANGE', NULL
           FROM order_items WHERE abs(quantity * unit_price::DECIMAL(19,2)) >= 100000000""",
    ]
)

RETAIL_SCHEMA_BUILD = f"WITH violations AS ({COLUMN_CONTRACT_VIOLATIONS}) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
               count(*) FILTER (NOT refused) AS rows_stored, count(*) FILTER (refused) AS rows_refused,
               (sum({LINE_TOTAL if table == "order_items" else "NULL::INT"}) FILTER (NOT refused))::DECIMAL(20,2)
                   AS stored_total
        FROM (SELECT *, {columns[0]} IN (SELECT row_id FROM violations WHERE table_name = '{table}') AS refused
              FROM {table})""" for table, columns in RETAIL_COLUMNS.items()
)

REJECTS_BY_REASON = f"""
SELECT table_name, reason[1] AS error_code, reason[2] AS column_name,
       count(*) OVER same_reason AS bad_records, count(DISTINCT file_path) OVER same_reason AS files_affected,
       file_path, line_no, line AS rejected_record
FROM ({_rejected_records_sql("customers", "new_customers", 4, 4, _CUSTOMER_REJECT_REASONS)}
      UNION ALL {_rejected_records_sql("retail_orders", "new_orders", 2, 3, _ORDER_REJECT_REASONS)}
      UNION ALL {_rejected_records_sql("order_items", "new_order_items", 4, 4, _LINE_REJECT_REASONS)}
      UNION ALL {_rejected_records_sql("price_lists", "price_lists", 4, 4, _PRICE_REJECT_REASONS)})
WHERE reason IS NOT NULL
WINDOW same_reason AS (PARTITION BY table_name, reason)
QUALIFY row_number() OVER (PARTITION BY table_name, reason ORDER BY file_path, line_no) = 1
"""

CUSTOMERS_INSERT = f"""
SELECT {_next_id_sql("customers", "customer_id")},
       f[1] AS first_name, f[2] AS last_name, f[3] AS email, {as_date("f[4]")} AS signup_date
FROM {records("new_customers", ",")}
WHERE len(f) = 4 AND {_length_check_sql("f[1]", 50)} AND {_length_check_sql("f[2]", 50)} AND {_length_check_sql("f[3]", 100)}
  AND (f[4] IS NULL OR signup_date IS NOT NULL)
"""

ORDERS_INSERT = f"""
SELECT {_next_id_sql("retail_orders", "order_id")},
       {as_bigint("f[1]")} AS customer_id, {as_date("f[2]")} AS order_date,
       CASE WHEN len(f) = 2 THEN 'PLACED' ELSE f[3] END AS status
FROM {records("new_orders", ",")}
WHERE len(f) IN (2, 3) AND customer_id IS NOT NULL AND order_date IS NOT NULL AND {_length_check_sql("f[3]", 20)}
"""

ORDER_ITEMS_INSERT = f"""
SELECT {_next_id_sql("order_items", "order_item_id")}, order_id, product_id, quantity, unit_price, line_total
FROM {_NEW_ORDER_LINES}
"""

ORDER_ITEMS_REPRICE = f"""
SELECT *, {LINE_TOTAL} AS line_total, quantity >= 12 AS was_updated
FROM (SELECT * REPLACE (if(quantity >= 12, round(unit_price * 0.9, 2), unit_price)::DECIMAL(10,2) AS unit_price)
      FROM order_items)
"""

PRODUCTS_PRICE_MERGE = f"""
WITH latest AS (
    SELECT {as_bigint("f[1]")} AS product_id, f[2] AS product_name, f[3] AS category, {as_amount("f[4]")} AS unit_price
    FROM {records("price_lists", ",")}
    WHERE len(f) = 4 AND product_id IS NOT NULL AND {_length_check_sql("f[2]", 100)} AND {_length_check_sql("f[3]", 50)}
      AND (f[4] IS NULL OR unit_price IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1)
SELECT n.*, CASE WHEN o.product_id IS NULL THEN 'INSERTED'
                 WHEN o IS DISTINCT FROM n THEN 'UPDATED' ELSE 'UNCHANGED' END AS merge_action
FROM latest n LEFT JOIN products o ON o.product_id = n.product_id
UNION ALL
SELECT *, 'UNCHANGED' FROM products ANTI JOIN latest USING (product_id)
"""

ORDER_TOTALS_REFRESH = f"""
SELECT order_id, count(*) AS line_count, count(*) FILTER (added) AS lines_added,
       sum(line_total)::DECIMAL(20,2) AS order_total
FROM (SELECT order_id, line_total, false AS added FROM {ORDER_LINES}
      UNION ALL SELECT order_id, line_total, true FROM {_NEW_ORDER_LINES})
GROUP BY order_id
"""

RETAIL_KEY_CHECK = " UNION ALL ".join(
    [
        *(
            f"""SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS key_value,
                       if({key} IS NULL, 'NULL_KEY', 'DUPLICATE_KEY') AS violation, count(*) AS row_count
                FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
            for table, (key, *_) in RETAIL_COLUMNS.items()
        ),
        *(
            f"""SELECT '{table}', '{key}', {key}, 'ORPHAN', count(*)
                FROM {table} ANTI JOIN {parent_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
            for table, key, parent_table in (
                ("retail_orders", "customer_id", "customers"),
                ("order_items", "order_id", "retail_orders"),
                ("order_items", "product_id", "products"),
            )
        ),
    ]
)

EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count(text) AS null_count,
               if({is_text}, count(*) FILTER (text = ''), NULL) AS empty_count,
               if({is_text}, count(*) FILTER (text LIKE ' %' OR text LIKE '% '), NULL) AS padded_count,
               if({is_text}, max(length(text)), NULL)::INT AS max_length,
               count(DISTINCT text) AS distinct_values
        FROM (SELECT {column}::VARCHAR AS text FROM {table})"""
    for table, columns in RETAIL_COLUMNS.items()
    for column in columns
    for is_text in [any(column == name for _, name, _ in _MAX_LENGTHS)]
)

MERGED_CUSTOMER_ACCOUNTS = """
SELECT min(id) AS customer_id, first(first_name ORDER BY first_name IS NULL, id) AS first_name,
       first(last_name ORDER BY last_name IS NULL, id) AS last_name, first(email ORDER BY id) AS email,
       min(signup_date) AS signup_date, count(*) AS num_accounts, sum(orders)::BIGINT AS num_orders
FROM (SELECT *, customer_id AS id, lower(trim(email, ' ')) AS tidy,
             (SELECT count(*) FROM retail_orders o WHERE o.customer_id = c.customer_id) AS orders FROM customers c)
GROUP BY CASE WHEN contains(tidy[2:-2], '@') THEN tidy ELSE id::VARCHAR END
"""
