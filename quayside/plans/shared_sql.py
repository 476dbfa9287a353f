"""Subqueries shared by the jobs' reference queries (DuckDB dialect).

The queries favour readability over performance, and share no logic with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "signup_date")
ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "status")
RETAIL_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "products": ("product_id", "product_name", "category", "unit_price"),
    "retail_orders": ORDER_COLUMNS,
    "order_items": (
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
    ),
}

LINE_TOTAL = "TRY_CAST(quantity * unit_price::DECIMAL(19,2) AS DECIMAL(10,2))"
ORDER_LINES = f"(SELECT *, {LINE_TOTAL} AS line_total FROM order_items)"

LATEST_CHANGE_FIRST = (
    "commit_version DESC, change_action = 'INSERT' DESC, change_id DESC"
)


def file_lines_sql(stage_name: str, path_pattern: str = ".*") -> str:
    """Build a subquery that splits a stage's files into numbered lines."""
    return rf"""(
        SELECT file_path, modified_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines
              FROM staged_files WHERE stage_name = '{stage_name}' AND regexp_full_match(file_path, '{path_pattern}')))"""


def records(stage_name: str, delimiter: str, path_pattern: str = ".*") -> str:
    """Build a subquery that parses a stage's delimited files into records, with their fields in the list ``f``."""
    null_values = "''" if delimiter == "|" else "'', 'NULL', 'null'"
    return rf"""(
        SELECT *, [CASE WHEN x NOT IN ({null_values}) THEN x END FOR x IN string_split(line, '{delimiter}')] AS f
        FROM {file_lines_sql(stage_name, path_pattern)}
        WHERE line_no > 1 AND regexp_matches(line, '[^\s\pZ]'))"""


def as_bigint(text: str) -> str:
    """Build a strict cast of a string field to BIGINT. Invalid values become null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def as_amount(text: str) -> str:
    """Build a strict cast of a string field to a DECIMAL(10,2) amount. Invalid values become null."""
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({text} AS DECIMAL(10,2)) END"


def as_date(text: str) -> str:
    """Build a strict cast of a string field to DATE. Invalid values become null."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'
                     THEN TRY_CAST({text} AS DATE) END"""


def json_documents_sql(table: str, text: str, predicate: str) -> str:
    """Build a subquery that explodes a JSON string column into one row per ``doc``, with its ``element_no``."""
    return f"""(
        SELECT * EXCLUDE (docs), generate_subscripts(docs, 1) AS element_no, unnest(docs) AS doc
        FROM (SELECT *, CASE WHEN NOT json_valid({text}) THEN []
                             WHEN json_type({text}) = 'ARRAY' THEN json_extract({text}, '$[*]')
                             ELSE [json({text})] END AS docs
              FROM {table} WHERE {text} IS NOT NULL AND {predicate}))"""


def json_string_sql(doc: str, path: str) -> str:
    """Build an expression for the value at ``path`` if it is a JSON string, else null."""
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END"


def json_integer_sql(doc: str, path: str) -> str:
    """Build an expression for the value at ``path`` if it is a JSON integer in BIGINT range, else null."""
    return f"""CASE WHEN json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(json_extract_string({doc}, '$.{path}') AS BIGINT) END"""


def _table_state_sql(
    snapshot_table: str, changes_table: str, columns: Sequence[str], change_filter: str
) -> str:
    key, column_list = columns[0], ", ".join(columns)
    return f"""(
        SELECT {column_list}, NULL::BIGINT AS last_version FROM {snapshot_table}
        WHERE {key} NOT IN (SELECT {key} FROM {changes_table} WHERE {change_filter})
        UNION ALL
        SELECT {column_list}, commit_version FROM {changes_table} WHERE {change_filter}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_CHANGE_FIRST}) = 1
            AND change_action = 'INSERT')"""


def customer_state_sql(change_filter: str = "true") -> str:
    """Build a subquery that applies the changes matching ``change_filter`` to customers, adding ``last_version``."""
    return _table_state_sql(
        "customers", "customer_changes", CUSTOMER_COLUMNS, change_filter
    )


def order_state_sql(change_filter: str = "true") -> str:
    """Build a subquery that applies the changes matching ``change_filter`` to orders, adding ``last_version``."""
    return _table_state_sql(
        "retail_orders", "order_changes", ORDER_COLUMNS, change_filter
    )


def column_value_sql(row_alias: str, columns: Sequence[str], name_expr: str) -> str:
    """Build an expression for the column of ``row_alias`` named by ``name_expr``, cast to VARCHAR."""
    cases = " ".join(
        f"WHEN '{column}' THEN {row_alias}.{column}::VARCHAR" for column in columns
    )
    return f"CASE {name_expr} {cases} END"


def applicable_rules_sql(table: str) -> str:
    """Build a subquery for a table's applicable validation rules, without checking that their columns exist."""
    return f"""(
        SELECT rule_id, lower(column_name) AS column_name, rule_type, fail_code FROM validation_rules
        WHERE is_active AND lower(source_table) = '{table}'
          AND rule_type IN ('NOT_NULL', 'FORMAT_EMAIL') AND fail_code <> 'PASS')"""


def rule_fails_sql(value: str) -> str:
    """Build a predicate that is true when ``value`` fails the rule in the current row."""
    return f"CASE rule_type WHEN 'NOT_NULL' THEN ({value}) IS NULL ELSE NOT contains({value}, '@') END"


def failing_rules_sql(table: str, row_alias: str, columns: Sequence[str]) -> str:
    """Build a subquery for the rules that the row ``row_alias`` fails."""
    names = ", ".join(f"'{column}'" for column in columns)
    return f"""(
        SELECT rule_id, fail_code FROM {applicable_rules_sql(table)}
        WHERE column_name IN ({names}) AND {rule_fails_sql(column_value_sql(row_alias, columns, "column_name"))})"""


def validation_status_sql(table: str, row_alias: str, columns: Sequence[str]) -> str:
    """Build an expression for the fail code of the first rule that the row ``row_alias`` fails, or PASS."""
    return f"coalesce((SELECT arg_min(fail_code, rule_id) FROM {failing_rules_sql(table, row_alias, columns)}), 'PASS')"


def customer_status_sql(row_alias: str) -> str:
    """Build an expression for the validation status of a customers row."""
    return validation_status_sql("customers", row_alias, CUSTOMER_COLUMNS)
