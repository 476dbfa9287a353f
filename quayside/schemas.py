"""Table schemas for the retail dataset."""

from __future__ import annotations

from quayside.declarations import ColumnSpec, Table
from quayside.functions.money import AMOUNT_TYPE

CUSTOMERS = Table(
    "customers",
    (
        ColumnSpec("customer_id", "bigint", auto_number=True),
        ColumnSpec("first_name", max_length=50),
        ColumnSpec("last_name", max_length=50),
        ColumnSpec("email", max_length=100),
        ColumnSpec("signup_date", "date"),
    ),
)

PRODUCTS = Table(
    "products",
    (
        ColumnSpec("product_id", "bigint", auto_number=True),
        ColumnSpec("product_name", max_length=100),
        ColumnSpec("category", max_length=50),
        ColumnSpec("unit_price", AMOUNT_TYPE),
    ),
)

ORDERS = Table(
    "retail_orders",
    (
        ColumnSpec("order_id", "bigint", auto_number=True),
        ColumnSpec("customer_id", "bigint", required=True, references=CUSTOMERS.name),
        ColumnSpec("order_date", "date", required=True),
        ColumnSpec("status", max_length=20, default="'PLACED'"),
    ),
)

ORDER_ITEMS = Table(
    "order_items",
    (
        ColumnSpec("order_item_id", "bigint", auto_number=True),
        ColumnSpec("order_id", "bigint", required=True, references=ORDERS.name),
        ColumnSpec("product_id", "bigint", required=True, references=PRODUCTS.name),
        ColumnSpec("quantity", "bigint", required=True),
        ColumnSpec("unit_price", AMOUNT_TYPE, required=True),
        ColumnSpec("line_total", AMOUNT_TYPE, computed="quantity * unit_price"),
    ),
)

RETAIL_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Price lists identify products by ID, so product_id comes from the source instead of being auto-generated.
PRICE_LISTS = Table(
    "price_lists",
    (ColumnSpec("product_id", "bigint", required=True), *PRODUCTS.fields[1:]),
)

_CONTACT_DETAIL_FIELDS = tuple(
    ColumnSpec(name)
    for name in (
        "company",
        "email",
        "workphone",
        "cellphone",
        "streetaddress",
        "city",
        "postalcode",
    )
)

CONTACTS = Table(
    "contacts",
    (
        ColumnSpec("id", "bigint"),
        ColumnSpec("last_name"),
        ColumnSpec("first_name"),
        *_CONTACT_DETAIL_FIELDS,
    ),
)

EXTERNAL_CONTACTS = Table(
    "external_contacts",
    (
        ColumnSpec("id"),
        ColumnSpec("lastname"),
        ColumnSpec("firstname"),
        *_CONTACT_DETAIL_FIELDS,
    ),
)

MAPPING_RULES = Table(
    "config_master",
    (
        ColumnSpec("config_id", "bigint", auto_number=True),
        ColumnSpec("source_table", max_length=50),
        ColumnSpec("source_column", max_length=50),
        ColumnSpec("target_column", max_length=50),
        ColumnSpec("transformation", max_length=50),
        ColumnSpec("is_active", "boolean", default="true"),
    ),
)

VALIDATION_RULES = Table(
    "validation_rules",
    (
        ColumnSpec("rule_id", "bigint", auto_number=True),
        ColumnSpec("source_table", max_length=50),
        ColumnSpec("column_name", max_length=50),
        ColumnSpec("rule_type", max_length=50),
        ColumnSpec("fail_code", max_length=50),
        ColumnSpec("is_active", "boolean", default="true"),
    ),
)

AUDIT_LOG = Table(
    "audit_log",
    (
        ColumnSpec("run_id", "bigint", auto_number=True),
        ColumnSpec(
            "run_timestamp",
            "timestamp_ntz",
            default="convert_timezone('UTC', localtimestamp())",
        ),
        ColumnSpec("source_table", max_length=50),
        ColumnSpec("records_read", "bigint"),
        ColumnSpec("records_passed", "bigint"),
        ColumnSpec("records_rejected", "bigint"),
        ColumnSpec("status", max_length=20),
    ),
)

STAGED_FILES = Table(
    "staged_files",
    (
        ColumnSpec("file_path", required=True),
        ColumnSpec("stage_name", required=True),
        ColumnSpec("modified_at", "timestamp_ntz", required=True),
        ColumnSpec("file_text", required=True),
    ),
)

QUERY_HISTORY = Table(
    "query_history",
    (
        ColumnSpec("query_id", "bigint", required=True),
        ColumnSpec("query_text"),
        ColumnSpec("execution_status", required=True),
        ColumnSpec("total_elapsed_time", "bigint"),
        ColumnSpec("bytes_scanned", "bigint"),
        ColumnSpec("warehouse_name"),
        ColumnSpec("start_time", "timestamp_ntz", required=True),
    ),
)

CREDIT_USAGE = Table(
    "credit_usage",
    (
        ColumnSpec("usage_id", "bigint", required=True),
        ColumnSpec("warehouse_name"),
        ColumnSpec("used_at", "timestamp_ntz", required=True),
        ColumnSpec("credits", AMOUNT_TYPE),
    ),
)


def build_change_feed_schema(table: Table, name: str) -> Table:
    """Build a table's change feed schema: a change ID, the source columns and CDC metadata."""
    return Table(
        name,
        (
            ColumnSpec("change_id", "bigint", auto_number=True),
            *(ColumnSpec(field.name, field.type) for field in table.fields),
            ColumnSpec("change_action", required=True),
            ColumnSpec("is_update", "boolean", required=True),
            ColumnSpec("commit_version", "bigint", required=True),
            ColumnSpec("changed_at", "timestamp_ntz", required=True),
            ColumnSpec("published_at", "timestamp_ntz", required=True),
        ),
    )


CUSTOMER_CHANGES = build_change_feed_schema(CUSTOMERS, "customer_changes")
ORDER_CHANGES = build_change_feed_schema(ORDERS, "order_changes")
