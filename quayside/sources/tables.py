"""Input tables, each stored in the data directory as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.database import Database, Transaction
from quayside.declarations import Table


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table | str) -> DataFrame:
    """Read an input table. Given a ``Table``, use its schema to skip schema inference."""
    if isinstance(table, str):
        return spark.read.parquet(table_location(data_dir, table))
    return spark.read.schema(table.without_computed().schema).parquet(
        table_location(data_dir, table.name)
    )


def copy_table(tx: Transaction, data_dir: str, table: Table) -> None:
    """Shallow-clone an input table into the database if it does not already exist.

    The clone references the source files, and writes to it never modify the source.
    """
    if not tx.has(table.name):
        select_exprs = [f"{field.value_sql} AS {field.name}" for field in table.fields]
        tx.link(
            table.name, table_location(data_dir, table.name), table.schema, select_exprs
        )


def open_database_with_tables(
    spark: SparkSession, location: str | None, data_dir: str, *tables: Table
) -> Database:
    """Open the database at ``location`` and shallow-clone any of the given input tables that are missing."""
    db = Database(spark, location)
    with db.transaction() as tx:
        for table in tables:
            copy_table(tx, data_dir, table)
    return db
