"""Command-line interface with one subcommand per schedulable data operation."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.database import Database
from quayside.declarations import Table
from quayside.ingest import contacts, directory, retail
from quayside.operators import audit, loading, validation
from quayside.operators.mapping import ColumnMapping
from quayside.operators.replica import Replica
from quayside.operators.writes import overwrite_table
from quayside.plans.catalog import (
    JOBS,
    parse_job_arguments,
    get_job_defaults,
    parameter_text,
)
from quayside.plans.elt import full_elt_run
from quayside.schemas import (
    CREDIT_USAGE,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    MAPPING_RULES,
    ORDER_CHANGES,
    ORDERS,
    VALIDATION_RULES,
)
from quayside.session import build_session
from quayside.sources import event_logs
from quayside.sources.literals import create_literal_df
from quayside.sources.rest import live_fetch, recorded_fetch
from quayside.sources.stage import Stage
from quayside.streaming import changes
from quayside.streaming.files import file_load_task
from quayside.streaming.quota import MONTHLY_USAGE, usage_task
from quayside.streaming.tasks import Feed, Task
from quayside.table_commands import (
    add_table_commands,
    apply_table_command,
    read_current_rows,
    list_tracked_tables,
)

FILE_FEEDS = {
    "contacts": contacts.CONTACT_FILES,
    "external-contacts": contacts.EXTERNAL_CONTACT_FILES,
    "customers": retail.NEW_CUSTOMERS,
    "orders": retail.NEW_ORDERS,
    "order-items": retail.NEW_ORDER_ITEMS,
}

# Streaming task factories. Each takes a database and the source location to monitor.
TASKS: dict[str, Callable[[Database, str], Task]] = {
    "change-log": lambda db, url: changes.create_change_log_task(
        db, Feed(db.spark, CUSTOMER_CHANGES, url)
    ),
    "change-rate": lambda db, url: changes.change_rate_task(
        db, Feed(db.spark, CUSTOMER_CHANGES, url)
    ),
    "validation": lambda db, url: changes.validation_task(
        db, Feed(db.spark, CUSTOMER_CHANGES, url)
    ),
    "orders": lambda db, url: changes.replica_task(
        db, Feed(db.spark, ORDER_CHANGES, url), Replica(ORDERS)
    ),
    "quota": lambda db, url: usage_task(db, Feed(db.spark, CREDIT_USAGE, url)),
    "contacts": lambda db, url: file_load_task(
        db, Stage(db.spark, url), contacts.CONTACT_FILES
    ),
}

# Merge-on-read tables: upserts are resolved to the current rows at read time.
KEYED_TABLES = (
    contacts.CURRENT_CONTACTS,
    directory.CURRENT_USERS,
    retail.ORDER_TOTALS,
    changes.HOURLY_CHANGES,
    MONTHLY_USAGE,
    Replica(CUSTOMERS),
    Replica(ORDERS),
)


def list_jobs(options: Namespace) -> None:
    """List the built-in jobs, or describe one job and its parameters."""
    if options.job:
        print(inspect.getdoc(JOBS[options.job]))
        for name, default in get_job_defaults(JOBS[options.job]).items():
            print(f"  {name}={parameter_text(default)}")
    else:
        for name, job in JOBS.items():
            print(f"{name}: {job.__doc__.splitlines()[0]}")


def run_job(options: Namespace) -> None:
    """Run a built-in job on a data directory, and show or save its result."""
    job = JOBS[options.job]
    try:
        job_kwargs = parse_job_arguments(job, options.parameters)
    except ValueError as exc:
        raise SystemExit(f"{options.job}: {exc}") from None
    _write_or_show(
        job(build_session(options.job), options.data_dir, **job_kwargs), options
    )


def run_elt(options: Namespace) -> None:
    """Run the full ELT pipeline against a database, resuming at the first incomplete step."""
    _write_or_show(
        full_elt_run(
            build_session(), options.data_dir, options.database, options.label
        ),
        options,
    )


def add_table(options: Namespace) -> None:
    """Create or replace a table from Parquet data."""
    with _open_database(options).transaction() as tx:
        df = tx.spark.read.parquet(options.location)
        overwrite_table(tx, Table.like(options.table, df), df)
        loading.reset_load_history(tx, options.table)


def list_stage(options: Namespace) -> None:
    """List a stage's files without opening them."""
    _write_or_show(
        Stage(build_session(), options.stage).files(options.pattern), options
    )


def load(options: Namespace) -> None:
    """Load new delimited files from a stage and report the result for each file."""
    db = _open_database(options)
    feed = FILE_FEEDS[options.feed]
    with db.transaction() as tx:
        load_id = loading.load_files(
            tx, Stage(db.spark, options.stage), feed, options.path
        ).load_id
    _write_or_show(
        loading.get_load_report(db.snapshot(), feed.table.name, load_id), options
    )


def load_json(options: Namespace) -> None:
    """Load new JSON files from a stage as documents and report the result for each file."""
    db = _open_database(options)
    with db.transaction() as tx:
        stage = Stage(db.spark, options.stage)
        load_id = loading.load_json_files(
            tx, stage, options.table, options.pattern, options.path
        ).load_id
    _write_or_show(
        loading.get_load_report(db.snapshot(), options.table, load_id), options
    )


def show_load_errors(options: Namespace) -> None:
    """Show which records failed in a previous load and why."""
    table = FILE_FEEDS[options.feed].table.name
    _write_or_show(
        loading.get_load_errors(
            _open_database(options).snapshot(), table, options.load_id
        ),
        options,
    )


def ingest_users(options: Namespace) -> None:
    """Ingest the user directory into its raw table and show the users."""
    db = _open_database(options)
    if options.replies:
        fetch = recorded_fetch(options.replies)
    else:
        fetch = live_fetch(
            create_literal_df(
                db.spark, [{"url": url} for url in options.urls], "url string"
            )
        )
    with db.transaction() as tx:
        directory.ingest_users(tx, fetch)
        if tx.read(directory.RAW_USERS).isEmpty():
            raise SystemExit(
                "No reply held a user, so the raw table was left as it was"
            )
    _write_or_show(directory.ingested_users(db.snapshot()), options)


def map_table(options: Namespace) -> None:
    """Apply the stored mapping rules to a table and save the mapped table."""
    with _open_database(options).transaction() as tx:
        mapping = ColumnMapping(
            options.table,
            read_current_rows(tx, options.table),
            tx.read(MAPPING_RULES.name),
        )
        mapping.save(tx)
    print(
        f"{mapping.mapped_table}: {len(mapping.applied)} rules applied, {len(mapping.columns)} columns"
    )


def validate_table(options: Namespace) -> None:
    """Validate a table against the stored rules, then quarantine and show the rejected rows."""
    db = _open_database(options)
    with db.transaction() as tx:
        validation.quarantine(
            tx,
            options.table,
            read_current_rows(tx, options.table),
            tx.read(VALIDATION_RULES.name),
        )
    _write_or_show(db.read(validation.rejects_table(options.table)), options)


def audit_table(options: Namespace) -> None:
    """Validate a table, quarantine rejected rows, append an audit row and show the latest runs."""
    db = _open_database(options)
    with db.transaction() as tx:
        audit.validate_and_audit(
            tx,
            options.table,
            read_current_rows(tx, options.table),
            tx.read(VALIDATION_RULES.name),
        )
    _write_or_show(audit.latest_runs(db.snapshot(), options.rows), options)


def summarize_emails(options: Namespace) -> None:
    """Count customers and invalid emails, and append an audit row."""
    db = _open_database(options)
    print(audit.audit_emails(db, db.read(CUSTOMERS.name)))


def stream(options: Namespace) -> None:
    """Run a streaming task on data arriving at a location until stopped."""
    db = _open_database(options)
    if options.orders_snapshot:
        with db.transaction() as tx:
            Replica(ORDERS).start(tx, options.orders_snapshot)
    _run_task(TASKS[options.task](db, options.location), options)


def log_writes(options: Namespace) -> None:
    """Log each change written to the customers table until stopped."""
    _run_task(changes.create_capture_log_task(_open_database(options)), options)


def show_pending(options: Namespace) -> None:
    """Show pending customer changes for the change log task without consuming them."""
    db = _open_database(options)
    _write_or_show(
        changes.get_pending_changes(
            db.snapshot(), Feed(db.spark, CUSTOMER_CHANGES, options.location)
        ),
        options,
    )


def read_event_logs(options: Namespace) -> None:
    """Parse a directory of Spark event logs into a query history for the usage reports."""
    history_df = event_logs.query_history(
        Stage(build_session(), options.stage), options.pattern, options.rolling
    )
    _write_or_show(event_logs.with_query_id(history_df), options)


def query(options: Namespace) -> None:
    """Run Spark SQL on the database's current tables, or a time travel query on its tracked tables."""
    snapshot = _open_database(options).snapshot()
    if not options.at:
        snapshot.create_views()
        for keyed_table in KEYED_TABLES:
            if keyed_table.exists(snapshot):
                keyed_table.read(snapshot).createOrReplaceTempView(keyed_table.name)
    for tracked_table in list_tracked_tables(snapshot):
        if not options.at or options.at >= tracked_table.horizon(snapshot)[0]:
            tracked_table.read(snapshot, options.at).createOrReplaceTempView(
                tracked_table.table.name
            )
    _write_or_show(snapshot.spark.sql(options.statement), options)


def _open_database(options: Namespace) -> Database:
    return Database(build_session(), options.database)


def _run_task(task: Task, options: Namespace) -> None:
    if options.once:
        task.catch_up()
    else:
        task.start(options.every).awaitTermination()


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    database, feed, stage, pattern, table, polling, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    database.add_argument("database", help="location of the database")
    feed.add_argument("feed", choices=FILE_FEEDS)
    stage.add_argument("stage", help="URL of the stage")
    pattern.add_argument(
        "--pattern",
        help="regular expression for the whole path of a file within the stage",
    )
    table.add_argument("--table", default=CUSTOMERS.name)
    polling.add_argument("--every", default="1 minute", help="polling interval")
    polling.add_argument(
        "--once", action="store_true", help="stop when what has come so far is consumed"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    output.add_argument(
        "--output", help="save the whole result as Parquet at this new location instead"
    )

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", list_jobs).add_argument(
        "job", nargs="?", choices=JOBS, metavar="job"
    )
    run_parser = add_command("run", run_job, output)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("parameters", nargs="*", metavar="name=value")
    elt_parser = add_command("elt", run_elt, database, output)
    elt_parser.add_argument("data_dir")
    elt_parser.add_argument(
        "--label",
        default="first",
        help="repeat a run's label to resume it; a new one starts over",
    )

    add_table_parser = add_command("add-table", add_table, database)
    add_table_parser.add_argument("table")
    add_table_parser.add_argument("location")
    for write_parser in add_table_commands(subparsers.add_parser):
        write_parser.set_defaults(
            action=lambda options: apply_table_command(build_session(), options)
        )

    add_command("list-stage", list_stage, stage, pattern, output)
    delimited_parser = add_command("load", load, database, feed, stage, output)
    json_parser = add_command("load-json", load_json, database, stage, pattern, output)
    json_parser.add_argument("--table", default=contacts.CONTACT_DOCUMENTS)
    for load_parser in (delimited_parser, json_parser):
        load_parser.add_argument(
            "--path",
            default="",
            help="list and load only the paths in the stage that start so",
        )
    add_command("load-errors", show_load_errors, database, feed, output).add_argument(
        "load_id"
    )
    source = add_command(
        "ingest-users", ingest_users, database, output
    ).add_mutually_exclusive_group(required=True)
    source.add_argument("--urls", nargs="+", help="pages to request")
    source.add_argument("--replies", help="location of recorded replies")

    add_command("map", map_table, database, table)
    add_command("validate", validate_table, database, table, output)
    add_command("audit", audit_table, database, table, output)
    add_command("email-summary", summarize_emails, database)

    add_command("log-writes", log_writes, database, polling)
    stream_parser = add_command("stream", stream, database, polling)
    stream_parser.add_argument("task", choices=TASKS)
    stream_parser.add_argument(
        "location", help="folder into which the rows or files are delivered"
    )
    stream_parser.add_argument(
        "--orders-snapshot", help="Parquet data from which the orders task starts"
    )
    add_command("pending", show_pending, database, output).add_argument(
        "location", help="folder of the change feed"
    )
    logs_parser = add_command("event-logs", read_event_logs, stage, pattern, output)
    logs_parser.add_argument(
        "--rolling",
        action="store_true",
        help="each application has a folder of log files",
    )
    sql_parser = add_command("sql", query, database, output)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="UTC time of the state to read"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    options.action(options)
