"""Change data capture (CDC): record a table's changes in its feed, ``<name>_feed``, within the same transaction."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from quayside.database import Snapshot, Transaction
from quayside.declarations import Table
from quayside.functions.times import timestamp_lit, utc_now
from quayside.operators.history import to_change_records
from quayside.operators.ordered import add_row_numbers
from quayside.schemas import build_change_feed_schema
from quayside.workspace import materialize


class Commit(NamedTuple):
    """A change feed's high-water mark: its maximum ``commit_version``, ``changed_at`` and ``change_id``."""

    version: int
    changed_at: datetime
    change_id: int


def get_change_feed_spec(table: Table) -> Table:
    """Return the spec of the table's change feed."""
    return build_change_feed_schema(table, f"{table.name}_feed")


def has_change_feed(snapshot: Snapshot, table: Table) -> bool:
    """Return whether the table has a change feed. If so, every write to the table must also append to the feed."""
    return snapshot.has(get_change_feed_spec(table).name)


def last_commit(snapshot: Snapshot, table: Table) -> Commit:
    """Return the feed's high-water mark. Each commit saves it, so the feed is scanned only before its first commit."""
    if saved_mark := snapshot.marks.get(_last_commit_key(table)):
        return Commit(
            saved_mark[0], datetime.fromisoformat(saved_mark[1]), saved_mark[2]
        )
    max_exprs = map(F.max, ("commit_version", "changed_at", "change_id"))
    version, changed_at, change_id = (
        snapshot.read(get_change_feed_spec(table).name).agg(*max_exprs).first()
    )
    return Commit(version or 0, changed_at or datetime.min, change_id or 0)


def save_last_commit(tx: Transaction, table: Table, commit: Commit) -> None:
    """Save ``commit`` as the feed's high-water mark."""
    tx.marks[_last_commit_key(table)] = [
        commit.version,
        commit.changed_at.isoformat(),
        commit.change_id,
    ]


def create_change_feed(tx: Transaction, table: Table) -> None:
    """Create an empty change feed for the table."""
    tx.create(get_change_feed_spec(table).name, get_change_feed_spec(table).schema)
    save_last_commit(tx, table, Commit(0, datetime.min, 0))


def record_changes(tx: Transaction, table: Table, row_images: DataFrame) -> None:
    """Append the changes between ``before`` and ``after`` structs to the feed as one commit, if there are any."""
    changes = materialize(to_change_records(row_images))
    if not (count := changes.count()):
        return
    feed = get_change_feed_spec(table)
    previous = last_commit(tx, table)
    commit = Commit(
        previous.version + 1,
        max(utc_now(), previous.changed_at + timedelta.resolution),
        previous.change_id + count,
    )
    now = timestamp_lit(commit.changed_at)
    commit_columns = {
        "commit_version": lit(commit.version).cast("bigint"),
        "changed_at": now,
        "published_at": now,
    }
    numbered_df = add_row_numbers(
        changes, feed.key, [table.key, "change_action"], after=previous.change_id
    )
    tx.append(feed.name, numbered_df.withColumns(commit_columns).select(*feed.columns))
    save_last_commit(tx, table, commit)


def record_inserts(tx: Transaction, table: Table, df: DataFrame) -> None:
    """Append the rows of ``df`` to the feed as inserts in one commit."""
    null_row = lit(None).cast(f"struct<{table.schema}>")
    record_changes(
        tx,
        table,
        df.select(null_row.alias("before"), struct(*table.columns).alias("after")),
    )


def join_snapshots(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two snapshots on the table key into ``before`` and ``after`` structs, null where unmatched."""
    row = struct(*table.columns)
    old_df = before.select(table.key, row.alias("before"))
    new_df = after.select(table.key, row.alias("after"))
    return old_df.join(new_df, table.key, "full")


def _last_commit_key(table: Table) -> str:
    return f"last commit of {table.name.lower()}"
