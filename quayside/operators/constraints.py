"""Report rows that violate their table's declared constraints. These checks are non-blocking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from quayside.declarations import TOO_LONG, ValidationCheck, Table
from quayside.operators.frames import union_by_name
from quayside.sizes import size_tasks_for_rows
from quayside.workspace import materialize


def find_column_violations(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per row id and column whose value is too long, missing or out of range."""

    def build_violation(check: ValidationCheck) -> Column:
        length = (
            F.length(check.column_name)
            if check.error_code == TOO_LONG
            else lit(None).cast("int")
        )
        return struct(
            lit(check.column_name).alias("column_name"),
            lit(check.error_code).alias("violation"),
            length.alias("found_length"),
        )

    violations = [
        when(check.broken, build_violation(check)) for check in table.checks()
    ]
    return (
        df.where(coalesce(*violations).isNotNull())
        .select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            inline(array(*violations)),
        )
        .where("violation IS NOT NULL")
        .distinct()
    )


def find_key_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Report duplicate and null primary keys, and foreign keys missing from their parent table.

    Rows are counted per key value before any join, which reduces a hot key to one row. The task count scales
    with the row count of the largest table, so the number of keys per task stays bounded.
    """
    parent_keys = {
        table.name: df.select(col(table.key).alias("key_value"))
        for table, df in tables.items()
    }
    reports = []
    for table, df in tables.items():
        invalid_keys = _count_by_key(table, df, table.key).where(
            "key_value IS NULL OR row_count > 1"
        )
        reports.append(
            invalid_keys.withColumn(
                "violation", expr("nvl2(key_value, 'DUPLICATE_KEY', 'NULL_KEY')")
            )
        )
        for field in table.fields:
            if field.references:
                foreign_keys = _count_by_key(table, df, field.name).where(
                    "key_value IS NOT NULL"
                )
                orphans = foreign_keys.join(
                    parent_keys[field.references], "key_value", "left_anti"
                )
                reports.append(orphans.withColumn("violation", lit("ORPHAN")))
    report = union_by_name(reports).select(
        "table_name", "column_name", "key_value", "violation", "row_count"
    )
    with size_tasks_for_rows(
        report.sparkSession, max(df.count() for df in tables.values())
    ):
        return materialize(report)


def _count_by_key(table: Table, df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(col(column).alias("key_value")).agg(
        count("*").alias("row_count")
    )
    return counts.withColumns(
        {"table_name": lit(table.name), "column_name": lit(column)}
    )
