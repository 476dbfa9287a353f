"""Time travel, cloning and change data capture (CDC) jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quayside.database import Database
from quayside.functions.text import normalize_email
from quayside.functions.times import timestamp_lit, utc_now
from quayside.ingest.retail import NEW_CUSTOMERS
from quayside.operators.frames import union_by_name
from quayside.operators.history import INSERT, is_insert
from quayside.operators.loading import FILE_ORDER, ingest_files
from quayside.operators.replica import Replica
from quayside.operators.tracked import ChangeStream, TrackedTable
from quayside.plans.inputs import (
    read_customer_history,
    read_order_history,
    restore_stage,
)
from quayside.reports.orders import count_status_transitions
from quayside.schemas import CUSTOMER_CHANGES, CUSTOMERS, ORDER_CHANGES, ORDERS
from quayside.sources.tables import read_table, table_location


def _init_tracked_orders(
    spark: SparkSession, data_dir: str, database: str | None
) -> tuple[Database, TrackedTable]:
    db = Database(spark, database)
    orders = TrackedTable(ORDERS)
    with db.transaction() as tx:
        orders.start(
            tx,
            table_location(data_dir, ORDERS.name),
            table_location(data_dir, ORDER_CHANGES.name),
        )
    return db, orders


def _open_customer_stream(db: Database, data_dir: str, name: str) -> ChangeStream:
    stream = ChangeStream(name, TrackedTable(CUSTOMERS))
    with db.transaction() as tx:
        stream.source.start(tx, table_location(data_dir, CUSTOMERS.name))
        stream.open(tx)
    return stream


def orders_update_look_back(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    stale_before: date = date(2024, 12, 1),
) -> DataFrame:
    """Cancel PLACED orders dated before ``stale_before`` and return the status before and after the update.

    Returns one row per order, including unchanged orders. Only changed orders are written. ``status_before`` comes
    from a time travel read just before the update.
    """
    db = Database(spark, database)
    orders = TrackedTable(ORDERS)
    is_stale = (col("status") == "PLACED") & (col("order_date") < stale_before)
    with db.transaction() as tx:
        orders.start(tx, table_location(data_dir, ORDERS.name))
        before_ts = max(utc_now(), orders.last_commit(tx).changed_at)
        orders.update(tx, is_stale, {"status": lit("CANCELLED")})
    history = orders.history(db.snapshot(), before_ts)
    states = history.states(
        now=lit(True), before=col("changed_at") <= timestamp_lit(before_ts)
    ).where("now IS NOT NULL")
    return states.selectExpr(
        "order_id",
        "now.customer_id",
        "now.order_date",
        "now.status AS status_now",
        "before.status AS status_before",
    )


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 2, 15, 0, 1),
    offset_seconds: int = -60,
) -> DataFrame:
    """Return the orders as of ``now`` plus ``offset_seconds``.

    Changes are filtered by event time, regardless of publish time. Each order reflects its latest change up to
    the cutoff, falling back to the snapshot.
    """
    return (
        read_order_history(spark, data_dir)
        .until(now + timedelta(seconds=offset_seconds))
        .state()
    )


def orders_clone_diverge(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    cloned_at: datetime = datetime(2025, 2, 15),
) -> DataFrame:
    """Update a shallow clone of the orders table and compare it with the source.

    The clone shares the source's files as of ``cloned_at`` and stores only its own update, which marks cancelled
    orders as refunded. Later changes to one table don't affect the other. Returns one row per order in either table.
    """
    db, source = _init_tracked_orders(spark, data_dir, database)
    with db.transaction() as tx:
        clone = source.clone(tx, "orders_clone", at=cloned_at)
        clone.update(tx, col("status") == "CANCELLED", {"status": lit("REFUNDED")})
    comparison = source.beside_clone(db.snapshot(), clone, "status").selectExpr(
        "order_id",
        "source IS NOT NULL AS in_source",
        "clone IS NOT NULL AS in_clone",
        "source.status AS source_status",
        "clone.status AS clone_status",
    )
    return comparison.where("in_source OR in_clone")


def order_history_compact(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    horizon: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Compact the order history by expiring versions already superseded as of ``horizon``.

    Time travel works from the horizon onward, and earlier reads are rejected. Returns the retained history: the
    deduplicated later changes and each order's latest version as of the horizon. Snapshot rows appear as INSERTs
    with a null change id, version and timestamp.
    """
    db, orders = _init_tracked_orders(spark, data_dir, database)
    with db.transaction() as tx:
        orders.compact(tx, horizon)
    history = orders.history(db.snapshot())
    retained = union_by_name(
        [history.changes, history.snapshot.withColumn("change_action", lit(INSERT))]
    )
    return retained.select(
        "order_id",
        "change_id",
        *ORDERS.columns[1:],
        "change_action",
        "commit_version",
        "changed_at",
    )


def orders_undo_window(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    start: datetime = datetime(2025, 3, 10, 9),
    seconds: int = 1,
) -> DataFrame:
    """Revert the order changes made within a time window, such as an accidental bulk update.

    Returns one row per affected order with its resulting values. The outcome is RESTORED, or REMOVED if the order
    didn't exist before the window. An order modified after the window is a CONFLICT and is left unchanged. The
    revert is a new commit, so history is preserved.
    """
    db, orders = _init_tracked_orders(spark, data_dir, database)
    with db.transaction() as tx:
        affected_orders = orders.undo(tx, start, start + timedelta(seconds=seconds))
    return affected_orders


def customers_update_feed(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Lowercase and trim customer emails, and return the change stream's pending records.

    Each changed email, regardless of length, produces a DELETE of the old row and an INSERT of the new one.
    Reading these records doesn't advance the stream offset.
    """
    db = Database(spark, database)
    email = col("email")
    stream = _open_customer_stream(db, data_dir, "email_updates")
    with db.transaction() as tx:
        TrackedTable(CUSTOMERS.of_any_length()).update(
            tx, email != normalize_email(email), {"email": normalize_email(email)}
        )
    return stream.pending(db.snapshot())


def customers_insert_feed(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Insert the staged customers, consume the resulting change stream into a log table, and return the log.

    The stream offset and the log append are committed in one transaction, so each change is logged exactly
    once.
    """
    db = Database(spark, database)
    stream = _open_customer_stream(db, data_dir, "customer_log")
    file_feed = replace(NEW_CUSTOMERS, table=CUSTOMERS.renamed(stream.source.feed.name))
    with db.transaction() as tx:
        records = ingest_files(
            tx, restore_stage(spark, data_dir, "new_customers"), file_feed
        ).rows
        stream.source.insert(tx, records, order=FILE_ORDER)
    with db.transaction() as tx:
        tx.append(stream.name, stream.consume(tx))
    return db.read(stream.name)


def customer_net_changes(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2025, 2, 1),
    new: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Return the net customer changes between ``old`` and ``new``.

    This is the minimal change set needed to sync a downstream replica. An updated customer produces a DELETE and
    an INSERT with ``is_update`` set. Changes that cancel out are omitted.
    """
    changed_at = col("changed_at")
    return read_customer_history(spark, data_dir).net_changes(
        changed_at <= timestamp_lit(old), changed_at <= timestamp_lit(new)
    )


def customers_merge_changes(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Merge the full change feed into a replica of the customers table and return the current rows.

    The latest change per customer takes precedence regardless of arrival order, so the merge is idempotent.
    ``last_version`` is null for customers that never changed.
    """
    db = Database(spark, database)
    replica = Replica(CUSTOMERS)
    with db.transaction() as tx:
        replica.start(tx, table_location(data_dir, CUSTOMERS.name))
        replica.merge(tx, read_table(spark, data_dir, CUSTOMER_CHANGES))
    return replica.read(db.snapshot())


def customers_version_history(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of every customer version and its validity interval.

    The snapshot row is version 1 and has a null ``valid_from``. Each later commit closes the current version and,
    unless it deletes the customer, opens a new one.
    """
    db = Database(spark, database)
    with db.transaction() as tx:
        tx.replace(
            "customers_history", read_customer_history(spark, data_dir).versions()
        )
    return db.read("customers_history")


def orders_customer_at_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new order with the customer's last name and email as of placement time.

    This is a point-in-time join, so later corrections don't affect the result. ``customer_found`` is false if the
    customer didn't exist at that time.
    """
    placements = (
        read_table(spark, data_dir, ORDER_CHANGES)
        .where(is_insert() & ~col("is_update"))
        .selectExpr("change_id", "order_id", "customer_id", "changed_at AS placed_at")
    )
    customers = read_customer_history(spark, data_dir).only("last_name", "email")
    return customers.at_events(
        placements, event_id="change_id", time="placed_at"
    ).selectExpr(
        *placements.columns,
        "state IS NOT NULL AS customer_found",
        "state.last_name",
        "state.email",
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order status transitions.

    Returns one row per pair of old and new status, with the update count, distinct order count and mean order
    age in days. Updates missing their preimage or postimage are excluded.
    """
    return count_status_transitions(read_table(spark, data_dir, ORDER_CHANGES))


def order_status_daily_counts(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Count orders by status at the end of each day to track the backlog.

    Changes take effect on their event date, regardless of publish time. Counts are forward-filled on days
    without changes, and null is treated as a separate status.
    """
    counts = read_order_history(spark, data_dir).daily_counts(
        "status", first_day, last_day
    )
    return counts.withColumnRenamed("num_rows", "num_orders")


def change_feed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the customer change feed.

    Returns one row per change and problem: duplicate delivery, late arrival, an unpaired update row, or a conflict
    with the customer's prior state. A valid feed returns no rows.
    """
    return read_customer_history(spark, data_dir).problems()
