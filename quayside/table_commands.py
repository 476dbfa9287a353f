"""CLI commands that write to a single table: ``insert``, ``update``, ``clone``, ``track`` and ``compact``."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quayside.database import Database, Snapshot, Transaction
from quayside.declarations import Table
from quayside.operators.tracked import TrackedTable
from quayside.operators.writes import insert_rows
from quayside.schemas import AUDIT_LOG, MAPPING_RULES, RETAIL_TABLES, VALIDATION_RULES
from quayside.sources.literals import create_literal_df

DECLARED_TABLES = (*RETAIL_TABLES, MAPPING_RULES, VALIDATION_RULES, AUDIT_LOG)


def get_table_definition(snapshot: Snapshot, name: str) -> Table:
    """Return the declared spec matching a table's schema (e.g. a clone's source), or a spec without constraints."""
    stored_df = snapshot.read(
        name
        if snapshot.has(name) or not snapshot.has(f"{name}_snapshot")
        else f"{name}_snapshot"
    )
    inferred_spec = Table.like(name, stored_df)
    declared_specs = (
        spec for table in DECLARED_TABLES for spec in (table, table.without_computed())
    )
    return next(
        (
            table.renamed(name)
            for table in declared_specs
            if table.schema == inferred_spec.schema
        ),
        inferred_spec,
    )


def list_tracked_tables(snapshot: Snapshot) -> list[TrackedTable]:
    """Return all tables in the database that have change tracking enabled."""
    names = [
        name.removesuffix("_snapshot")
        for name in snapshot.table_names()
        if name.endswith("_snapshot")
    ]
    candidates = (TrackedTable(get_table_definition(snapshot, name)) for name in names)
    return [
        tracked_table for tracked_table in candidates if tracked_table.exists(snapshot)
    ]


def read_current_rows(snapshot: Snapshot, name: str) -> DataFrame:
    """Read a table's current rows, whether it is stored in full or as a snapshot plus changes."""
    return TrackedTable(get_table_definition(snapshot, name)).read(snapshot)


def insert(tx: Transaction, options: Namespace) -> None:
    """Insert literal rows into a declared table. Ids are issued, and omitted columns get their defaults."""
    table = get_table_definition(tx, options.table)
    rows = [json.loads(row, parse_int=str, parse_float=str) for row in options.rows]
    column_names = [
        field.name for field in table.supplied_fields if field.name in rows[0]
    ]
    if not table[table.key].auto_number or any(
        row.keys() != set(column_names) for row in rows
    ):
        raise ValueError(
            f"{table.name} must issue its own ids, and all rows must name the same of its other columns"
        )
    string_rows = [
        {name: value if value is None else str(value) for name, value in row.items()}
        | {"row_no": row_no}
        for row_no, row in enumerate(rows)
    ]
    input_df = create_literal_df(
        tx.spark,
        string_rows,
        ", ".join([*(f"{name} string" for name in column_names), "row_no int"]),
    )
    if (tracked_table := TrackedTable(table)).exists(tx):
        tracked_table.insert(tx, input_df, ["row_no"])
    else:
        insert_rows(tx, table, input_df, ["row_no"])


def update(tx: Transaction, options: Namespace) -> None:
    """Set columns to SQL expressions in the rows that satisfy an SQL condition."""
    declared_spec = get_table_definition(tx, options.table)
    table = declared_spec.of_any_length() if options.any_length else declared_spec
    parts = (assignment.partition("=") for assignment in options.assignments)
    assignments = {name.strip().lower(): expr(value) for name, _, value in parts}
    TrackedTable(table).update(tx, expr(options.where), assignments)


def clone(tx: Transaction, options: Namespace) -> None:
    """Make a table that starts with the rows of another, copying none, and then goes its own way."""
    source = TrackedTable(get_table_definition(tx, options.table))
    target = TrackedTable(source.table.renamed(options.name))
    if tx.has(options.name) or target.exists(tx):
        raise ValueError(f"There already is a table {options.name}")
    if source.exists(tx):
        source.clone(tx, options.name, options.at)
    elif options.at:
        raise ValueError(f"{options.table} isn't tracked, so it has no past to clone")
    elif options.tracked:
        target.track(tx, source=options.table)
    else:
        tx.clone(options.name, options.table)


def track(tx: Transaction, options: Namespace) -> None:
    """Record every change to a table with unique keys from now on, for past states and change streams."""
    TrackedTable(get_table_definition(tx, options.table)).track(tx)


def compact(tx: Transaction, options: Namespace) -> None:
    """Expire the versions of a tracked table that were superseded by a UTC time."""
    TrackedTable(get_table_definition(tx, options.table)).compact(tx, options.horizon)


def add_table_commands(
    add_parser: Callable[..., ArgumentParser],
) -> list[ArgumentParser]:
    """Register the table subcommands. Pass the parsed arguments to :func:`apply_table_command`."""
    parsers = {}
    for command in (insert, update, clone, track, compact):
        parsers[command] = add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].add_argument("database", help="location of the database")
        parsers[command].add_argument("table")
        parsers[command].set_defaults(write=command)
    parsers[insert].add_argument(
        "rows", nargs="+", metavar="row", help="a JSON object of column values"
    )
    parsers[update].add_argument("assignments", nargs="+", metavar="column=expression")
    parsers[update].add_argument("--where", default="true")
    parsers[update].add_argument(
        "--any-length",
        action="store_true",
        help="let values exceed their declared length",
    )
    parsers[clone].add_argument("name", help="name of the clone")
    parsers[clone].add_argument(
        "--tracked",
        action="store_true",
        help="store only its changes; keys must be unique",
    )
    parsers[clone].add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="UTC time of the tracked state to clone",
    )
    parsers[compact].add_argument("horizon", type=datetime.fromisoformat)
    return list(parsers.values())


def apply_table_command(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command in a single transaction."""
    with Database(spark, options.database).transaction() as tx:
        options.write(tx, options)


def run_table_command(spark: SparkSession, *arguments: str) -> None:
    """Parse command-line arguments and run the table command on the given Spark session."""
    parser = ArgumentParser(prog="quayside")
    add_table_commands(parser.add_subparsers(required=True).add_parser)
    apply_table_command(spark, parser.parse_args(arguments))
