"""Insert, update and merge rows according to a table spec. Writes to a tracked table also append to its change feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import Future
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    nullif,
    raise_error,
    struct,
    when,
)

from quayside.database import Snapshot, Transaction
from quayside.declarations import BAD_VALUE, ValidationCheck, Table, first_error
from quayside.functions.text import named
from quayside.operators.capture import (
    get_change_feed_spec,
    has_change_feed,
    join_snapshots,
    record_changes,
    record_inserts,
)
from quayside.operators.frames import union_by_name
from quayside.operators.ordered import add_row_numbers
from quayside.sources.literals import create_literal_df
from quayside.workspace import materialize


def rejected_table_name(table: Table) -> str:
    """Return the name of the table that stores rejected rows with their ``error_code`` and ``column_name``."""
    return f"{table.name}_refused"


def validate_and_overwrite(tx: Transaction, table: Table, df: DataFrame) -> None:
    """Create or replace the table, routing rows that violate a constraint to the rejected-rows table."""
    validated_df = table.with_computed(df).select(
        *table.columns, first_error(table.checks()).alias("error")
    )
    overwrite_table(tx, table, validated_df.where("error IS NULL"))
    tx.replace(
        rejected_table_name(table),
        validated_df.where("error IS NOT NULL").select(*table.columns, "error.*"),
    )


def overwrite_table(tx: Transaction, table: Table, df: DataFrame) -> None:
    """Create or replace the table without validating the rows."""
    before_df = tx.read(table.name) if has_change_feed(tx, table) else None
    write_future = tx.replace(table.name, df.select(*map(named, table.columns)))
    if before_df is not None:
        record_changes(
            tx, table, join_snapshots(table, before_df, write_future.result())
        )


def get_id_high_water_mark(snapshot: Snapshot, table: Table) -> int:
    """Return the table's highest current, historical, rejected or reserved ID, or 0 if there is none."""
    stored_dfs = [
        snapshot.read(name)
        for name in (
            table.name,
            get_change_feed_spec(table).name,
            rejected_table_name(table),
        )
        if snapshot.has(name)
    ]
    max_ids = [
        get_max_id(table, *stored_dfs),
        snapshot.marks.get(_id_reservation_key(table)),
    ]
    return max((max_id for max_id in max_ids if max_id is not None), default=0)


def reserve_ids(tx: Transaction, table: Table, *source_dfs: DataFrame) -> None:
    """Reserve the IDs in ``source_dfs`` so they are never reused, as other tables may still reference deleted rows."""
    max_ids = [get_max_id(table, *source_dfs), tx.marks.get(_id_reservation_key(table))]
    tx.marks[_id_reservation_key(table)] = max(
        (max_id for max_id in max_ids if max_id is not None), default=None
    )


def get_max_id(table: Table, *source_dfs: DataFrame) -> int | None:
    """Return the maximum value of the table's key across ``source_dfs``."""
    return (
        union_by_name(df.select(table.key) for df in source_dfs)
        .agg(F.max(table.key))
        .first()[0]
        if source_dfs
        else None
    )


def _id_reservation_key(table: Table) -> str:
    return f"ids reserved in {table.name}"


def append_with_sequential_ids(
    tx: Transaction, table: Table, df: DataFrame, order_by: Sequence[str]
) -> Future[DataFrame]:
    """Append schema-conformed rows with consecutive IDs that continue from the table's high-water mark.

    IDs follow ``order_by``, which must uniquely identify a row, so they don't depend on partitioning. Those
    columns are evaluated several times: materialize ``df`` first if they are expensive or nondeterministic.
    """
    numbered_df = add_row_numbers(
        df, table.key, order_by, after=get_id_high_water_mark(tx, table)
    )
    return _append(tx, table, numbered_df)


def _append(tx: Transaction, table: Table, df: DataFrame) -> Future[DataFrame]:
    if not has_change_feed(tx, table):
        return tx.append(table.name, df.select(*table.columns))
    if not tx.has(table.name):
        raise ValueError(
            f"{table.name} is stored as its changes only; insert through its TrackedTable"
        )
    write_future = tx.append(table.name, df.select(*table.columns))
    record_inserts(tx, table, write_future.result())
    return write_future


def insert_rows(
    tx: Transaction, table: Table, df: DataFrame, order_by: Sequence[str]
) -> Future[DataFrame]:
    """Insert ``df`` with IDs assigned in ``order_by`` order. Omitted columns get their default or null.

    The transaction fails if any row violates a constraint.
    """
    conformed_df = conform_to_schema(table.with_defaults(df), table, numbered=False)
    return append_with_sequential_ids(tx, table, materialize(conformed_df), order_by)


def insert_values(tx: Transaction, table: Table, *rows: Mapping[str, Any]) -> range:
    """Insert literal rows and return their generated IDs. All rows must specify the same columns."""
    input_fields = [table[name] for name in rows[0]]
    if any(row.keys() != rows[0].keys() for row in rows) or not set(
        input_fields
    ) <= set(table.supplied_fields):
        raise ValueError(
            "Rows must name the same columns, and none that is auto-numbered or computed"
        )
    first_id = get_id_high_water_mark(tx, table) + 1
    ids = range(first_id, first_id + len(rows))
    schema = ", ".join(
        f"{field.name} {field.type}" for field in (table[table.key], *input_fields)
    )
    values_df = create_literal_df(
        tx.spark, [{table.key: row_id, **row} for row_id, row in zip(ids, rows)], schema
    )
    _append(tx, table, conform_to_schema(table.with_defaults(values_df), table))
    return ids


def conform_to_schema(df: DataFrame, table: Table, numbered: bool = True) -> DataFrame:
    """Cast to the declared types and add computed columns. A constraint violation fails the job."""
    return table.with_computed(
        _raise_on_error(
            _cast_to_schema(df, table), table, first_error(table.checks(numbered))
        )
    )


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    source_types = dict(df.dtypes)
    casts = {
        field.name: col(field.name).try_cast(field.type)
        for field in table.supplied_fields
        if source_types[field.name] != field.type
    }
    if not casts:
        return df
    cast_checks = [
        ValidationCheck(BAD_VALUE, name, isnotnull(name) & value.isNull())
        for name, value in casts.items()
    ]
    return _raise_on_error(df, table, first_error(cast_checks)).withColumns(casts)


def _raise_on_error(df: DataFrame, table: Table, error: Column) -> DataFrame:
    """Fail the write if a row has an ``error``. Guarding a column instead of filtering avoids computing values twice."""
    message = format_string(
        f"%s in {table.name}.%s", error["error_code"], error["column_name"]
    )
    guarded_col = table.supplied_fields[0].name
    return df.withColumn(
        guarded_col,
        when(error.isNull(), col(guarded_col)).otherwise(raise_error(message)),
    )


def apply_update(
    df: DataFrame, table: Table, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Return all rows of ``df``, with ``assignments`` applied to those matching ``condition``.

    Assignments read the pre-update values, and a null condition doesn't match. A new value that violates
    its column's constraints fails the job; a computed value that doesn't fit its type becomes null.
    """
    if not assignments.keys() <= {field.name for field in table.supplied_fields}:
        raise ValueError(
            f"Only columns that a writer supplies to {table.name} can be set"
        )
    is_matched = col("_matched")
    new_values = {
        name: when(is_matched, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    updated_df = _cast_to_schema(
        df.withColumn("_matched", condition).withColumns(new_values), table
    )
    error = first_error(
        check for check in table.checks() if check.column_name in assignments
    )
    return table.with_computed(
        _raise_on_error(updated_df, table, when(is_matched, error))
    ).drop("_matched")


def update_rows(
    tx: Transaction, table: Table, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Update the stored table in one pass without a shuffle, recalculating computed columns."""
    df = tx.read(table.name)
    if has_change_feed(tx, table):
        # Materialize once so the table and its feed stay consistent even if an assignment is random or time-dependent.
        row_struct = struct(*table.columns)
        df = apply_update(
            df.withColumn("before", row_struct), table, condition, assignments
        )
        df = materialize(df.withColumn("before", nullif("before", row_struct)))
        record_changes(
            tx, table, df.where("before IS NOT NULL").withColumn("after", row_struct)
        )
    else:
        df = apply_update(df, table, condition, assignments)
    tx.replace(table.name, df.select(*table.columns))


def merge_rows(tx: Transaction, table: Table, source_df: DataFrame) -> DataFrame:
    """Upsert ``source_df`` into the table. ``source_df`` must have one row per key.

    Returns the merged rows with ``merge_action``: INSERTED, UPDATED or UNCHANGED.
    """
    before, after = col("before"), col("after")
    before_after_df = join_snapshots(table, tx.read(table.name), source_df).withColumn(
        "after", coalesce(after, before)
    )
    tx.replace(table.name, before_after_df.select("after.*"))
    if has_change_feed(tx, table):
        record_changes(tx, table, before_after_df)
    action = (
        when(before.isNull(), "INSERTED")
        .when(before != after, "UPDATED")
        .otherwise("UNCHANGED")
    )
    return before_after_df.select("after.*", action.alias("merge_action"))
