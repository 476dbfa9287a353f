"""Jobs driven by the mapping and validation rule tables, and their audit log."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays

from quayside.database import Database
from quayside.functions.text import named
from quayside.operators.audit import (
    audit_emails,
    backfill_email_audits,
    latest_runs,
    log_validation,
    validate_and_audit,
    validate_and_audit_all,
)
from quayside.operators.frames import union_by_name
from quayside.operators.mapping import ColumnMapping
from quayside.operators.publishing import publish_clean_tables
from quayside.operators.validation import (
    STATUS,
    Validated,
    Validator,
    compare_validations,
    quarantine,
    rejects_table,
    review_sample,
)
from quayside.operators.writes import insert_values
from quayside.plans.inputs import read_customer_history, read_retail
from quayside.reports.customers import compute_revenue_by_status
from quayside.schemas import (
    AUDIT_LOG,
    CUSTOMERS,
    MAPPING_RULES,
    ORDERS,
    PRODUCTS,
    RETAIL_TABLES,
    VALIDATION_RULES,
)
from quayside.sources.tables import open_database_with_tables, read_table
from quayside.table_commands import read_current_rows, run_table_command
from quayside.workspace import materialize

# Rule inserted by mapping_rule_added. Its ID and active flag come from the table definition.
_UPPERCASE_EMAIL_RULE = {
    "source_table": "customers",
    "source_column": "email",
    "target_column": "EMAIL_UPPER",
    "transformation": "UPPER",
}

# Validation rule and email repair used by customers_repair_trial.
_NAME_REQUIRED_RULE = {
    "source_table": "customers",
    "column_name": "first_name",
    "rule_type": "NOT_NULL",
    "fail_code": "FAIL_NULL_NAME",
}
_EMAIL_REPAIR = (
    "email = replace(replace(email, ' at ', '@'), '\N{FULLWIDTH COMMERCIAL AT}', '@')"
)


def _build_customer_mapping(spark: SparkSession, data_dir: str) -> ColumnMapping:
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    return ColumnMapping(
        CUSTOMERS.name,
        customers_df,
        read_table(spark, data_dir, MAPPING_RULES),
        key=CUSTOMERS.key,
    )


def _build_customer_validator(spark: SparkSession, data_dir: str) -> Validator:
    return Validator(
        CUSTOMERS.name, CUSTOMERS.columns, read_table(spark, data_dir, VALIDATION_RULES)
    )


def _validate_customers(spark: SparkSession, data_dir: str) -> Validated:
    return _build_customer_validator(spark, data_dir).validate(
        read_table(spark, data_dir, CUSTOMERS)
    )


def customers_config_mapping(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Apply the stored mapping rules to the customers and save ``customers_mapped``.

    Active rules run in ID order, each on the output of earlier rules. Because the rules determine the schema,
    the result is returned in long format: one row per customer and column, with the value cast to string.
    """
    db = Database(spark, database)
    mapping = _build_customer_mapping(spark, data_dir)
    with db.transaction() as tx:
        mapping.save(tx)
    column_names = lit(mapping.columns)
    column_values = array(*[named(name).cast("string") for name in mapping.columns])
    unpivot_expr = explode(map_from_arrays(column_names, column_values)).alias(
        "column_name", "column_value"
    )
    return db.read(mapping.mapped_table).select(mapping.source_key(), unpivot_expr)


def mapping_rule_added(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Map the customers, insert a rule for an uppercase email column, and rerun the mapping.

    Demonstrates extending a mapping through configuration, with no code change. Returns each customer's mapped
    email, the new column and the ID assigned to the rule.
    """
    db = open_database_with_tables(spark, database, data_dir, CUSTOMERS, MAPPING_RULES)

    def map_customers() -> ColumnMapping:
        with db.transaction() as tx:
            mapping = ColumnMapping(
                CUSTOMERS.name,
                tx.read(CUSTOMERS.name),
                tx.read(MAPPING_RULES.name),
                CUSTOMERS.key,
            )
            mapping.save(tx)
        return mapping

    map_customers()
    with db.transaction() as tx:
        (config_id,) = insert_values(tx, MAPPING_RULES, _UPPERCASE_EMAIL_RULE)
    updated_mapping = map_customers()
    return db.read(updated_mapping.mapped_table).select(
        updated_mapping.source_key(),
        col("email").cast("string"),
        "email_upper",
        lit(config_id).cast("bigint").alias("added_config_id"),
    )


def retail_mapping_changes(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Map customers, products and orders, and report statistics for each rule.

    Returns one row per applied rule, with counts of input, null and changed values. A rule that changes nothing
    is either a plain copy or no longer needed.
    """
    rules_df = read_table(spark, data_dir, MAPPING_RULES)
    stats_dfs = []
    with Database(spark, database).transaction() as tx:
        for table in (CUSTOMERS, PRODUCTS, ORDERS):
            mapping = ColumnMapping(
                table.name, read_table(spark, data_dir, table), rules_df
            )
            mapping.save(tx)
            stats_dfs.append(mapping.effects())
    return union_by_name(stats_dfs)


def customers_validate_quarantine(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Validate the customers against the stored rules and overwrite ``customers_rejects``.

    Returns every customer with a ``validation_status``: the fail code of the failing rule with the lowest ID,
    or PASS. Inactive and inapplicable rules are skipped.
    """
    db = Database(spark, database)
    rules_df = read_table(spark, data_dir, VALIDATION_RULES)
    with db.transaction() as tx:
        result = quarantine(
            tx, CUSTOMERS.name, read_table(spark, data_dir, CUSTOMERS), rules_df
        )
    return result.clean.unionByName(db.read(rejects_table(CUSTOMERS.name)))


def customers_map_then_validate(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Apply the mapping rules to the customers, then validate the result.

    Mapping first means that repaired values aren't rejected and that validation rules can check derived columns.
    Saves the mapped table, the rejects and an audit row, and returns each customer's status.
    """
    mapping = _build_customer_mapping(spark, data_dir)
    validator = Validator(
        CUSTOMERS.name, mapping.columns, read_table(spark, data_dir, VALIDATION_RULES)
    )
    with Database(spark, database).transaction() as tx:
        mapping.save(tx)
        result = validator.quarantine(tx, tx.read(mapping.mapped_table))
        log_validation(tx, CUSTOMERS.name, result)
    return result.rows.select(mapping.source_key(), STATUS)


def customers_validation_audit(
    spark: SparkSession, data_dir: str, database: str | None = None, runs: int = 2
) -> DataFrame:
    """Validate the customers ``runs`` times and return the audit log.

    Each run overwrites the rejects table and appends an audit row with its run ID, timestamp and counts. A failed
    run appends nothing. A scheduled run would pass ``runs=1`` and a database.
    """
    db = open_database_with_tables(
        spark, database, data_dir, CUSTOMERS, VALIDATION_RULES
    )
    for _ in range(runs):
        with db.transaction() as tx:
            validate_and_audit(
                tx,
                CUSTOMERS.name,
                tx.read(CUSTOMERS.name),
                tx.read(VALIDATION_RULES.name),
            )
    return db.read(AUDIT_LOG.name)


def retail_rule_audit(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Validate each of the four retail tables against its own rules and return the audit log.

    Writes a rejects table and an audit row for each table. If a table has no applicable rules, all its rows pass.
    """
    db = Database(spark, database)
    rules_df = read_table(spark, data_dir, VALIDATION_RULES)
    with db.transaction() as tx:
        validate_and_audit_all(
            tx,
            {table.name: read_table(spark, data_dir, table) for table in RETAIL_TABLES},
            rules_df,
        )
    return db.read(AUDIT_LOG.name)


def retail_clean_publish(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish clean copies of the retail tables, enforcing validation rules and referential integrity.

    A row is rejected if it fails a stored rule (RULE), or if its customer, order or product is missing (ORPHAN) or
    was itself rejected (PARENT_WITHHELD). Writes a rejects table and an audit row for each table. Returns one row
    per rejected ID, with the cause, the fail code or parent table, and the row count.
    """
    db = Database(spark, database)
    rules_df = read_table(spark, data_dir, VALIDATION_RULES)
    with db.transaction() as tx:
        publish_clean_tables(
            tx,
            {table: read_table(spark, data_dir, table) for table in RETAIL_TABLES},
            rules_df,
        )
    rejected_df = union_by_name(
        db.read(rejects_table(table.name)).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_id", "cause", "detail"
        )
        for table in RETAIL_TABLES
    )
    return rejected_df.groupBy(*rejected_df.columns).agg(count("*").alias("row_count"))


def customers_repair_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an email repair using the ``insert``, ``clone`` and ``update`` commands.

    Adds a rule that requires a first name, then clones the customers table. In the clone, " at " and the
    full-width at sign are replaced with ``@`` in emails that lack one. Returns one row per customer, with the
    email and validation status from both tables.
    """
    db = open_database_with_tables(spark, None, data_dir, CUSTOMERS, VALIDATION_RULES)
    clone_table = "customers_trial"
    run_table_command(
        spark, "insert", db.url, VALIDATION_RULES.name, json.dumps(_NAME_REQUIRED_RULE)
    )
    run_table_command(spark, "clone", db.url, CUSTOMERS.name, clone_table, "--tracked")
    run_table_command(
        spark,
        "update",
        db.url,
        clone_table,
        _EMAIL_REPAIR,
        "--where",
        "email NOT LIKE '%@%'",
        "--any-length",
    )

    snapshot = db.snapshot()
    status_expr = Validator(
        CUSTOMERS.name, CUSTOMERS.columns, snapshot.read(VALIDATION_RULES.name)
    ).status()

    def read_with_status(table_name: str, prefix: str) -> DataFrame:
        df = read_current_rows(snapshot, table_name)
        return df.select(
            "customer_id",
            col("email").alias(f"{prefix}_email"),
            status_expr.alias(f"{prefix}_status"),
        )

    joined_df = read_with_status(CUSTOMERS.name, "source").join(
        read_with_status(clone_table, "clone"), "customer_id"
    )
    return joined_df.select(
        "customer_id", "source_email", "clone_email", "source_status", "clone_status"
    )


def customers_email_summary(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Run a basic check on customer emails without a rule table.

    An email is invalid if it is null or contains no ``@``. Returns the appended audit row with a one-line
    summary message.
    """
    db = Database(spark, database)
    message = audit_emails(db, read_table(spark, data_dir, CUSTOMERS))
    return (
        latest_runs(db.snapshot(), 1)
        .drop("run_id", "run_timestamp")
        .withColumn("message", lit(message))
    )


def latest_audit_runs(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    run_times: tuple[datetime, ...] = tuple(
        datetime(2025, month, 1) for month in (1, 2, 3, 4)
    ),
    shown: int = 3,
) -> DataFrame:
    """Backfill the email check for ``run_times`` to show whether data quality is improving.

    Each run checks the customers as of its run time and is logged with that timestamp. Returns the latest
    ``shown`` audit rows, newest first.
    """
    db = Database(spark, database)
    backfill_email_audits(db, read_customer_history(spark, data_dir), run_times)
    return latest_runs(db.snapshot(), shown)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per customer rule, to find rules that never fire or are shadowed by earlier ones.

    Returns one row per rule, including inapplicable rules, with the number of customers that fail it, fail it
    first, and fail only that rule.
    """
    return _build_customer_validator(spark, data_dir).hit_counts(
        read_table(spark, data_dir, CUSTOMERS)
    )


def rejects_recheck(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Validate the customers before and after applying their changes, and save the current rejects.

    Returns one row per customer rejected in either run, with both statuses and an outcome: FIXED, DELETED,
    STILL_REJECTED or NEWLY_REJECTED.
    """
    db = Database(spark, database)
    history = read_customer_history(spark, data_dir)
    validator = _build_customer_validator(spark, data_dir)
    with db.transaction() as tx:
        result_before = validator.quarantine(tx, history.snapshot)
        current_df = materialize(history.state())
    with db.transaction() as tx:
        result_after = validator.quarantine(tx, current_df)
    return compare_validations(result_before, result_after, CUSTOMERS.key)


def revenue_by_validation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer validation status, to prioritize data quality fixes.

    Returns one row per status, with its customer count, order count and revenue. Orders from unknown customers
    are excluded.
    """
    return compute_revenue_by_status(
        read_retail(spark, data_dir), _validate_customers(spark, data_dir)
    )


def rejects_review_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rejected customers per fail code for manual review.

    Sampling is uniform within each fail code and deterministic for the same seed and data. ``rejected_total`` is
    the number of rejects with that fail code before sampling.
    """
    sample_df = review_sample(
        _validate_customers(spark, data_dir).rejected, CUSTOMERS.key, size, seed
    )
    return sample_df.select(
        STATUS, "sample_no", "rejected_total", "customer_id", "email"
    )
