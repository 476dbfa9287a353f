"""Streaming tasks for change data capture (CDC) feeds.

A feed may deliver duplicates or rows that are days late, and every row must still be processed exactly once.
A watermark cannot guarantee that, and streaming state grows unbounded without one. Processed IDs and
running totals are therefore stored in Parquet tables, and executors hold no state between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.database import Database, Snapshot, Transaction
from quayside.functions.times import timestamp_lit, start_of_hour, utc_now
from quayside.operators.audit import log_validation
from quayside.operators.history import DELETE, is_insert, is_late
from quayside.operators.replica import Replica
from quayside.operators.tracked import ChangeStream, TrackedTable
from quayside.operators.upsert import KeyedTable, take_once
from quayside.operators.validation import Validator
from quayside.schemas import CUSTOMERS, VALIDATION_RULES
from quayside.streaming.tasks import Feed, PollingTask, Task, totals_task

CHANGE_LOG = "customers_change_log"
CLEAN_CUSTOMERS = "customer_changes_clean"
QUARANTINED_CUSTOMERS = "customer_changes_quarantine"

_PROCESSED_FILES = "customers_change_log_files"
_CHANGE_LOG_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string, "
    "change_type string, processed_at timestamp_ntz, run_no int, commit_version bigint"
)
_COUNT_COLUMNS = ("inserts", "updates", "deletes", "feed_rows", "late_rows")

CUSTOMER_WRITES = ChangeStream("customer_writes", TrackedTable(CUSTOMERS))

HOURLY_CHANGES = KeyedTable(
    "hourly_changes",
    ("window_start",),
    lambda df: df.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    ),
)


def create_change_log_task(db: Database, feed: Feed, run_no: int = 1) -> Task:
    """Create a task that appends every customer change in the feed to the change log, tagged with ``run_no``."""
    with db.transaction() as tx:
        tx.create_if_missing(CHANGE_LOG, _CHANGE_LOG_SCHEMA)

    def log_batch(tx: Transaction, batch_df: DataFrame) -> None:
        _log_changes(tx, batch_df, run_no)
        tx.append(_PROCESSED_FILES, batch_df.select("feed_file").distinct())

    return Task(db, CHANGE_LOG, _with_source_file_path(feed.stream()), log_batch)


def create_capture_log_task(db: Database, run_no: int = 1) -> Task:
    """Create a task that captures changes to the database's customers table in the change log, tagged with ``run_no``.

    Change tracking starts when the task is first created, so pre-existing rows are not logged.
    """
    with db.transaction() as tx:
        tx.create_if_missing(CHANGE_LOG, _CHANGE_LOG_SCHEMA)
        CUSTOMER_WRITES.source.track(tx)
        CUSTOMER_WRITES.open(tx)

    def log_pending_changes(tx: Transaction) -> None:
        if CUSTOMER_WRITES.has_pending(tx):
            _log_changes(tx, CUSTOMER_WRITES.consume_commits(tx), run_no)

    return PollingTask(db, CUSTOMER_WRITES.name, log_pending_changes)


def _log_changes(tx: Transaction, changes_df: DataFrame, run_no: int) -> None:
    entries_df = changes_df.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        col("change_action").alias("change_type"),
        timestamp_lit(utc_now()).alias("processed_at"),
        lit(run_no).alias("run_no"),
        "commit_version",
    )
    tx.append(CHANGE_LOG, entries_df)


def get_pending_changes(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return changes pending for :func:`create_change_log_task` without consuming them or opening processed files."""
    delivered_df = feed.delivered()
    if not snapshot.has(_PROCESSED_FILES):
        return delivered_df
    files_df = _with_source_file_path(
        snapshot.spark.read.format("binaryFile").load(feed.url)
    )
    pending_files = (
        files_df.join(snapshot.read(_PROCESSED_FILES), "feed_file", "left_anti")
        .select("feed_file")
        .collect()
    )
    return delivered_df.where(
        col("_metadata.file_path").isin([row["feed_file"] for row in pending_files])
    )


def _with_source_file_path(df: DataFrame) -> DataFrame:
    return df.select("*", col("_metadata.file_path").alias("feed_file"))


def validation_task(db: Database, feed: Feed) -> Task:
    """Create a task that routes new or updated customer rows to a clean or quarantine table and audits each batch.

    The rules table is reloaded for every micro-batch, so rules can change while the task is running.
    """
    with db.transaction() as tx:
        for table in (CLEAN_CUSTOMERS, QUARANTINED_CUSTOMERS):
            tx.create_if_missing(
                table, f"change_id bigint, {CUSTOMERS.schema}, validation_status string"
            )

    def validate_batch(tx: Transaction, batch_df: DataFrame) -> None:
        deduplicated_df = take_once(
            tx, "customer_changes_received", batch_df, "change_id", "changed_at"
        ).drop("changed_at")
        if not deduplicated_df.isEmpty():
            result = Validator(
                CUSTOMERS.name, CUSTOMERS.columns, tx.read(VALIDATION_RULES.name)
            ).validate(deduplicated_df)
            tx.append(CLEAN_CUSTOMERS, result.clean)
            tx.append(QUARANTINED_CUSTOMERS, result.rejected)
            log_validation(tx, CUSTOMERS.name, result)

    upserts_df = (
        feed.stream()
        .where(is_insert())
        .select("change_id", *CUSTOMERS.columns, "changed_at")
    )
    return Task(db, "customer_validation", upserts_df, validate_batch)


def replica_task(db: Database, feed: Feed, replica: Replica) -> Task:
    """Create a task that merges each micro-batch of changes into a replica."""
    return Task(db, f"{replica.table.name}_replica", feed.stream(), replica.merge)


def change_rate_task(db: Database, feed: Feed) -> Task:
    """Create a task that maintains :data:`HOURLY_CHANGES`, counting changes in hourly event-time windows."""
    is_update = col("is_update")
    flags = (
        is_insert() & ~is_update,
        is_insert() & is_update,
        (col("change_action") == DELETE) & ~is_update,
        lit(True),
        is_late(),
    )
    increments_df = feed.stream().select(
        "change_id",
        start_of_hour(col("changed_at")).alias("window_start"),
        *[flag.cast("bigint").alias(name) for name, flag in zip(_COUNT_COLUMNS, flags)],
    )
    return totals_task(db, HOURLY_CHANGES, increments_df, "change_id", "window_start")
