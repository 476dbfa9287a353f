"""DuckDB reference queries for the rule-driven jobs. Like the jobs, they read the rule tables."""

from __future__ import annotations

from quayside.plans.shared_sql import (
    CUSTOMER_COLUMNS,
    ORDER_LINES,
    RETAIL_COLUMNS,
    customer_state_sql,
    customer_status_sql,
    failing_rules_sql,
    rule_fails_sql,
    applicable_rules_sql,
    validation_status_sql,
    column_value_sql,
)

_WITH_ADDED_RULE = """(
    FROM config_master UNION ALL
    SELECT coalesce(max(config_id), 0) + 1, 'customers', 'email', 'EMAIL_UPPER', 'UPPER', true FROM config_master)"""


def _mapping_steps_sql(table: str, rules_relation: str = "config_master") -> str:
    """Build SQL for the table's columns after each rule, each tracked as a source column plus upper/trim flags."""
    source_columns = f"[{{name: c, origin: c, upper: false, trim: false}} FOR c IN {list(RETAIL_COLUMNS[table])}]"
    return f"""(
        WITH RECURSIVE rules AS (
            SELECT row_number() OVER (ORDER BY config_id) AS step, config_id, transformation,
                   lower(source_column) AS source, lower(target_column) AS target
            FROM {rules_relation}
            WHERE is_active AND lower(source_table) = '{table}'
              AND transformation IN ('UPPER', 'TRIM', 'NONE') AND target_column <> ''),
        steps(step, config_id, was, now, columns) AS (
            SELECT 0::BIGINT, NULL::BIGINT, columns[0], columns[0], columns FROM (SELECT {source_columns} AS columns)
            UNION ALL
            SELECT step, config_id, was, now,
                   if(was IS NULL, columns, list_append([c FOR c IN columns IF c.name <> now.name], now))
            FROM (SELECT *, {{name: target, origin: was.origin, upper: was.upper OR transformation = 'UPPER',
                              trim: was.trim OR transformation = 'TRIM'}} AS now
                  FROM (SELECT r.*, s.columns, [c FOR c IN s.columns IF c.name = r.source][1] AS was
                        FROM steps s JOIN rules r ON r.step = s.step + 1)))
        FROM steps)"""


def _mapped_value_sql(table: str, column: str) -> str:
    source_expr = column_value_sql("t", RETAIL_COLUMNS[table], f"{column}.origin")
    trimmed_expr = f"if({column}.trim, trim({source_expr}, ' '), {source_expr})"
    # DuckDB's upper() maps characters one to one. Replace sharp s explicitly, as it is the only character in the
    # data that uppercases to two.
    return (
        f"if({column}.upper, upper(replace({trimmed_expr}, 'ß', 'SS')), {trimmed_expr})"
    )


def _mapped_customers_sql(rules_relation: str = "config_master") -> str:
    return f"""
        SELECT t.customer_id, mapped.name AS column_name, {_mapped_value_sql("customers", "mapped")} AS column_value
        FROM (SELECT *, unnest((SELECT arg_max(columns, step) FROM {_mapping_steps_sql("customers", rules_relation)})) AS mapped
              FROM customers) t"""


def _audit_counts_sql(table: str, relation: str, reject_condition: str) -> str:
    return f"""'{table}' AS source_table, count(*) AS records_read, count(*) FILTER (NOT rejected) AS records_passed,
               count(*) FILTER (rejected) AS records_rejected, 'COMPLETED' AS status
               FROM (SELECT {reject_condition} AS rejected FROM {relation} t)"""


def _rule_audit_sql(run_id: int, table: str) -> str:
    reject_condition = (
        f"{validation_status_sql(table, 't', RETAIL_COLUMNS[table])} <> 'PASS'"
    )
    return f"SELECT {run_id}::BIGINT AS run_id, {_audit_counts_sql(table, table, reject_condition)}"


_BAD_EMAIL = "NOT coalesce(contains(email, '@'), false)"

CUSTOMERS_CONFIG_MAPPING = _mapped_customers_sql()

MAPPING_RULE_ADDED = f"""
SELECT customer_id,
       max(column_value) FILTER (column_name = 'email') AS email,
       max(column_value) FILTER (column_name = 'email_upper') AS email_upper,
       (SELECT max(config_id) FROM {_WITH_ADDED_RULE}) AS added_config_id
FROM ({_mapped_customers_sql(_WITH_ADDED_RULE)})
GROUP BY customer_id
"""

RETAIL_MAPPING_CHANGES = " UNION ALL ".join(
    f"""SELECT config_id, '{table}' AS table_name, now.name AS target_column,
               count(t.{RETAIL_COLUMNS[table][0]}) AS rows_seen,
               rows_seen - count({_mapped_value_sql(table, "was")}) AS null_rows,
               count(*) FILTER ({_mapped_value_sql(table, "was")} <> {_mapped_value_sql(table, "now")}) AS changed_rows
        FROM {_mapping_steps_sql(table)} LEFT JOIN {table} t ON true
        WHERE was IS NOT NULL GROUP BY config_id, now.name"""
    for table in ("customers", "products", "retail_orders")
)

CUSTOMERS_VALIDATE_QUARANTINE = (
    f"SELECT *, {customer_status_sql('c')} AS validation_status FROM customers c"
)

CUSTOMERS_MAP_THEN_VALIDATE = f"""
SELECT customer_id,
       coalesce(arg_min(fail_code, rule_id) FILTER ({rule_fails_sql("column_value")}), 'PASS') AS validation_status
FROM ({_mapped_customers_sql()}) LEFT JOIN {applicable_rules_sql("customers")} USING (column_name)
GROUP BY customer_id
"""

REPEATED_AUDIT_COUNTS = " UNION ALL ".join(
    _rule_audit_sql(run_id, "customers") for run_id in (1, 2)
)

RETAIL_AUDIT_COUNTS = " UNION ALL ".join(
    _rule_audit_sql(*run) for run in enumerate(RETAIL_COLUMNS, start=1)
)

CUSTOMERS_EMAIL_SUMMARY = f"""
SELECT *, format('Validation complete. Total: {{}}, Bad emails: {{}}', records_read, records_rejected) AS message
FROM (SELECT {_audit_counts_sql("customers", "customers", _BAD_EMAIL)})
"""

LATEST_AUDIT_RUNS = (
    " UNION ALL ".join(
        f"""SELECT {month}::BIGINT AS run_id, TIMESTAMP '2025-0{month}-01' AS run_timestamp,
                   {_audit_counts_sql("customers", customer_state_sql(f"changed_at <= '2025-0{month}-01'"), _BAD_EMAIL)}"""
        for month in (1, 2, 3, 4)
    )
    + " ORDER BY run_timestamp DESC LIMIT 3"
)

RULE_HIT_COUNTS = f"""
WITH hits AS (
    SELECT (SELECT list(rule_id ORDER BY rule_id) FROM {failing_rules_sql("customers", "c", CUSTOMER_COLUMNS)}) AS failed
    FROM customers c)
SELECT rule_id, fail_code,
       rule_id IN (SELECT rule_id FROM {applicable_rules_sql("customers")} WHERE column_name IN {CUSTOMER_COLUMNS}) AS applies,
       (SELECT count(*) FROM hits WHERE list_contains(failed, rule_id)) AS failing_rows,
       (SELECT count(*) FROM hits WHERE failed[1] = rule_id) AS first_failing_rows,
       (SELECT count(*) FROM hits WHERE failed = [rule_id]) AS only_failing_rows
FROM validation_rules WHERE lower(source_table) = 'customers'
"""

REJECTS_RECHECK = f"""
SELECT customer_id, old_status, new_status,
       CASE WHEN new_status IS NULL THEN 'DELETED' WHEN new_status = 'PASS' THEN 'FIXED'
            WHEN old_status <> 'PASS' THEN 'STILL_REJECTED' ELSE 'NEWLY_REJECTED' END AS outcome
FROM (SELECT customer_id, {customer_status_sql("c")} AS old_status FROM customers c)
FULL JOIN (SELECT customer_id, {customer_status_sql("c")} AS new_status FROM {customer_state_sql()} c) USING (customer_id)
WHERE old_status <> 'PASS' OR new_status <> 'PASS'
"""

REVENUE_BY_VALIDATION_STATUS = f"""
SELECT validation_status, count(DISTINCT customer_id) AS num_customers, count(DISTINCT order_id) AS num_orders,
       coalesce(sum(line_total), 0)::DECIMAL(20,2) AS revenue
FROM ({CUSTOMERS_VALIDATE_QUARANTINE})
LEFT JOIN retail_orders USING (customer_id) LEFT JOIN {ORDER_LINES} USING (order_id)
GROUP BY validation_status
"""

_STATUS_WITH_NAME_RULE = (
    "if({0} = 'PASS' AND first_name IS NULL, 'FAIL_NULL_NAME', {0})"
)

EMAILS_BEFORE_AND_AFTER_REPAIR = f"""
WITH repaired AS (
    SELECT * REPLACE (if('@' IN email, email, regexp_replace(email, ' at |＠', '@', 'g')) AS email)
    FROM customers),
source AS (SELECT *, {customer_status_sql("c")} AS old FROM customers c),
trial AS (SELECT customer_id, email, {customer_status_sql("c")} AS new FROM repaired c)
SELECT customer_id, source.email AS source_email, trial.email AS clone_email,
       {_STATUS_WITH_NAME_RULE.format("old")} AS source_status, {_STATUS_WITH_NAME_RULE.format("new")} AS clone_status
FROM source JOIN trial USING (customer_id)
"""


def _reject_reason_cte(table: str, **foreign_keys: str) -> str:
    status_expr = validation_status_sql(table, "r", RETAIL_COLUMNS[table])
    parent_checks = " ".join(
        f"""WHEN {key} NOT IN (SELECT row_id FROM judged_{parent}) THEN ['ORPHAN', '{parent}']
            WHEN {key} IN (SELECT row_id FROM judged_{parent} WHERE reason NOT NULL)
            THEN ['PARENT_WITHHELD', '{parent}']"""
        for parent, key in foreign_keys.items()
    )
    return f"""judged_{table} AS (
        SELECT '{table}' AS table_name, {RETAIL_COLUMNS[table][0]} AS row_id,
               CASE WHEN code <> 'PASS' THEN ['RULE', code] {parent_checks} END AS reason
        FROM (SELECT *, {status_expr} AS code FROM {table} r))"""


WITHHELD_RETAIL_ROWS = f"""
WITH {_reject_reason_cte("customers")}, {_reject_reason_cte("products")}, {_reject_reason_cte("retail_orders", customers="customer_id")},
     {_reject_reason_cte("order_items", retail_orders="order_id", products="product_id")}
SELECT table_name, row_id, reason[1] AS cause, reason[2] AS detail, count(*) AS row_count
FROM ({" UNION ALL ".join(f"FROM judged_{table}" for table in RETAIL_COLUMNS)}) WHERE reason NOT NULL GROUP BY ALL
"""
