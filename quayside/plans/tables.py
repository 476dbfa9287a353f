"""Jobs that create, load, update and inspect the retail tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from quayside.concurrency import parallel_map
from quayside.database import Database, Snapshot
from quayside.declarations import Table
from quayside.functions.money import AMOUNT_TYPE, sum_amounts
from quayside.ingest import retail
from quayside.operators.accounts import merge_duplicate_accounts
from quayside.operators.constraints import find_column_violations, find_key_violations
from quayside.operators.frames import preview, union_by_name
from quayside.operators.loading import dry_run, reset_load_history, load_files
from quayside.operators.profiling import profile_columns
from quayside.operators.writes import (
    rejected_table_name,
    validate_and_overwrite,
    update_rows,
)
from quayside.plans.inputs import RETAIL_FEEDS, restore_stage
from quayside.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RETAIL_TABLES
from quayside.sources.tables import copy_table, open_database_with_tables, read_table


def retail_schema_build(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Create or replace the four retail tables from the snapshot, validating each row against its table spec.

    A row with a missing, overlong or overflowing value is quarantined with the reason, never truncated. Key
    constraints aren't enforced. Returns one row per table with the counts of rows read, stored and rejected,
    and the total amount of the stored order lines.
    """
    db = Database(spark, database)
    with db.transaction() as tx:
        for table in RETAIL_TABLES:
            validate_and_overwrite(tx, table, read_table(spark, data_dir, table))
            reset_load_history(tx, table.name)
    return union_by_name(
        _count_stored_and_rejected(db.snapshot(), table) for table in RETAIL_TABLES
    )


def _count_stored_and_rejected(tables: Snapshot, table: Table) -> DataFrame:
    amount = (
        col("line_total")
        if "line_total" in table.columns
        else lit(None).cast(AMOUNT_TYPE)
    )
    stored_df = tables.read(table.name).select(
        lit(True).alias("stored"), amount.alias("amount")
    )
    rejected_df = tables.read(rejected_table_name(table)).select(
        lit(False).alias("stored")
    )
    return union_by_name([stored_df, rejected_df]).agg(
        lit(table.name).alias("table_name"),
        count("*").alias("rows_read"),
        count_if("stored").alias("rows_stored"),
        count_if(~col("stored")).alias("rows_refused"),
        sum_amounts("amount").alias("stored_total"),
    )


def deliveries_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged files for the retail tables without loading them.

    Returns one row per table and rejection reason, with the record and file counts and the first rejected record.
    """

    def validate_stage(stage_name: str) -> DataFrame:
        return dry_run(
            restore_stage(spark, data_dir, stage_name), RETAIL_FEEDS[stage_name]
        )

    return union_by_name(parallel_map(spark, validate_stage, RETAIL_FEEDS))


def _insert_from_stage(
    spark: SparkSession, data_dir: str, database: str | None, stage_name: str
) -> DataFrame:
    feed = RETAIL_FEEDS[stage_name]
    with Database(spark, database).transaction() as tx:
        copy_table(tx, data_dir, feed.table)
        load_result = load_files(tx, restore_stage(spark, data_dir, stage_name), feed)
    return load_result.rows


def customers_insert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Insert customers from newly staged files and return the inserted rows.

    Ids continue the table's sequence without gaps, in file and line order. A record with a wrong field count, an
    overlong value or an invalid date is quarantined with the reason and doesn't consume an id.
    """
    return _insert_from_stage(spark, data_dir, database, "new_customers")


def orders_insert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Insert orders from newly staged files and return them, with ids assigned as in ``customers_insert``.

    An omitted status field defaults to PLACED, while an explicit null is preserved.
    Customer id and order date are required, but the customer foreign key isn't enforced.
    """
    return _insert_from_stage(spark, data_dir, database, "new_orders")


def order_items_insert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Insert order lines from newly staged files and return them, with ids assigned as in ``customers_insert``.

    All four fields are required. The price is rounded to cents before the line total is computed, and a record
    whose total overflows its type is rejected.
    """
    return _insert_from_stage(spark, data_dir, database, "new_order_items")


def order_items_reprice(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    min_quantity: int = 12,
    price_factor: Decimal = Decimal("0.9"),
) -> DataFrame:
    """Discount every order line with a quantity of at least ``min_quantity``, and return the full table.

    New prices are rounded to cents, and line totals are recomputed from the table spec. ``was_updated`` flags
    the matched lines. Not idempotent: rerunning on the same database applies the discount again.
    """
    db = open_database_with_tables(spark, database, data_dir, ORDER_ITEMS)
    is_bulk = col("quantity") >= min_quantity
    with db.transaction() as tx:
        update_rows(
            tx,
            ORDER_ITEMS,
            is_bulk,
            {"unit_price": F.round(col("unit_price") * price_factor, 2)},
        )
    return db.read(ORDER_ITEMS.name).withColumn("was_updated", is_bulk)


def products_price_merge(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert products from the staged price lists and return the full table.

    The most recently delivered record for each product replaces its whole row, or is inserted if the product is
    new. ``merge_action`` indicates whether this run INSERTED or UPDATED the row or left it UNCHANGED.
    """
    with open_database_with_tables(
        spark, database, data_dir, PRODUCTS
    ).transaction() as tx:
        merged_df = retail.merge_price_lists(
            tx, restore_stage(spark, data_dir, "price_lists", exact_times=True)
        )
    return merged_df


def order_totals_refresh(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Incrementally refresh the per-order totals table from new order-line files.

    The first run aggregates the existing lines. The result matches a full rebuild, but only the affected
    orders are written. ``lines_added`` counts the lines loaded from files.
    """
    db = Database(spark, database)
    with db.transaction() as tx:
        retail.save_order_totals(tx, read_table(spark, data_dir, ORDER_ITEMS))
        stage = restore_stage(spark, data_dir, "new_order_items")
    with db.transaction() as tx:
        retail.refresh_order_totals(tx, stage)
    return retail.ORDER_TOTALS.read(db.snapshot())


def customers_dedupe_merge(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Merge duplicate customer accounts and reassign their orders to the surviving account.

    Accounts with the same email, ignoring case and leading or trailing spaces, merge into the lowest id, with
    missing names filled from the duplicates. Returns one row per surviving account with its account and order
    counts. The merge preserves all orders and is idempotent.
    """
    db = open_database_with_tables(spark, database, data_dir, CUSTOMERS, ORDERS)
    with db.transaction() as tx:
        merged_accounts = merge_duplicate_accounts(tx)
    order_counts = (
        db.read(ORDERS.name).groupBy("customer_id").agg(count("*").alias("num_orders"))
    )
    return merged_accounts.join(order_counts, "customer_id", "left").fillna(
        0, "num_orders"
    )


def column_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate the retail tables' column constraints, without writing anything.

    Returns one row per table, row id and column: NULL_VALUE, OUT_OF_RANGE, or TOO_LONG with the actual length.
    Duplicate rows are reported once.
    """
    return union_by_name(
        find_column_violations(table, read_table(spark, data_dir, table))
        for table in RETAIL_TABLES
    )


def retail_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the retail tables' primary and foreign keys, which are declared but never enforced.

    Returns one row per violating value of a key column, with its row count: DUPLICATE_KEY, NULL_KEY,
    or ORPHAN if the value is missing from the referenced table.
    """
    return find_key_violations(
        {table: read_table(spark, data_dir, table) for table in RETAIL_TABLES}
    )


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each retail column to help choose its mapping and validation rules.

    The maximum length and the counts of null, empty and space-padded values are exact. The distinct count
    is approximate, with a standard error below 1%.
    """
    return union_by_name(
        profile_columns(table.name, read_table(spark, data_dir, table))
        for table in RETAIL_TABLES
    )


def table_preview(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = ("customer", "orders", "lineitem"),
    rows: int = 5,
) -> DataFrame:
    """Preview large tables without a full scan.

    Returns ``rows`` arbitrary rows per table, serialized as JSON so that different schemas fit in one result.
    """

    def preview_table(name: str) -> DataFrame:
        return preview(read_table(spark, data_dir, name), rows).select(
            lit(name).alias("table_name"), "*"
        )

    return union_by_name(parallel_map(spark, preview_table, tables))
