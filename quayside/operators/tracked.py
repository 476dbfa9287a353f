"""Change-tracked tables that support change streams, point-in-time clones and rollback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from quayside.database import Snapshot, Transaction
from quayside.declarations import Table
from quayside.functions.times import timestamp_lit, timestamp_sql
from quayside.operators import capture
from quayside.operators.frames import latest_per_key
from quayside.operators.history import TableHistory, change_rank
from quayside.operators.ordered import add_row_numbers
from quayside.operators.writes import (
    conform_to_schema,
    get_max_id,
    insert_rows,
    update_rows,
    apply_update,
)
from quayside.workspace import materialize


class ExpiredHistoryError(LookupError):
    """Raised when a read requires changes older than the table's retention horizon."""


@dataclass(frozen=True)
class TrackedTable:
    """A table with one row per key, stored as ``<name>_snapshot`` plus the change feed ``<name>_feed``.

    Each write appends to the feed under a single ``commit_version``, so its cost scales with the rows changed.
    A regular table converted with :meth:`track` also keeps its current rows under its original name and
    still accepts regular writes. In both cases the table and its feed always stay consistent.
    """

    table: Table

    @property
    def _snapshot(self) -> str:
        return f"{self.table.name}_snapshot"

    @property
    def _horizon_mark(self) -> str:
        return f"retention horizon of {self.table.name.lower()}"

    @property
    def feed(self) -> Table:
        """The spec of the table's change feed."""
        return capture.get_change_feed_spec(self.table)

    def exists(self, snapshot: Snapshot) -> bool:
        """Return whether the table is tracked."""
        return snapshot.has(self._snapshot) and capture.has_change_feed(
            snapshot, self.table
        )

    def start(
        self,
        tx: Transaction,
        snapshot_location: str,
        changes_location: str | None = None,
    ) -> None:
        """Initialize from a Parquet snapshot and an optional change feed, without modifying either.

        Does nothing if already tracked. If a regular table with this name exists, it is tracked as is instead.
        """
        if self.exists(tx):
            return
        if tx.has(self.table.name):
            if changes_location:
                raise ValueError(
                    f"{self.table.name} is already stored, so it can't take on another table's changes"
                )
            self.track(tx)
            return
        tx.link(self._snapshot, snapshot_location, self.table.schema)
        if changes_location:
            tx.link(self.feed.name, changes_location, self.feed.schema)
        else:
            capture.create_change_feed(tx, self.table)

    def track(self, tx: Transaction, source: str | None = None) -> None:
        """Start tracking from a zero-copy clone of ``source`` (this table by default), unless already tracked."""
        if not self.exists(tx):
            tx.clone(self._snapshot, source or self.table.name)
            capture.create_change_feed(tx, self.table)

    def history(
        self, snapshot: Snapshot, earliest_time: datetime | None = None
    ) -> TableHistory:
        """Return the table's base snapshot and changes. ``earliest_time`` is the earliest time the caller will query."""
        if earliest_time and earliest_time < (horizon := self.horizon(snapshot)[0]):
            raise ExpiredHistoryError(
                f"{self.table.name} can be read only from {horizon} on"
            )
        return TableHistory(
            snapshot.read(self._snapshot), snapshot.read(self.feed.name), self.table.key
        )

    def read(self, snapshot: Snapshot, at: datetime | None = None) -> DataFrame:
        """Return the table's current state, or its state as of commit time ``at``."""
        if at:
            return self.history(snapshot, at).until(at).state()
        return (
            snapshot.read(self.table.name)
            if snapshot.has(self.table.name)
            else self.history(snapshot).state()
        )

    def last_commit(self, snapshot: Snapshot) -> capture.Commit:
        """Return the highest commit version, timestamp and change ID so far."""
        return capture.last_commit(snapshot, self.table)

    def horizon(self, snapshot: Snapshot) -> tuple[datetime, int]:
        """Return the earliest timestamp and version that can still be read."""
        timestamp, version = snapshot.marks.get(self._horizon_mark) or (
            datetime.min.isoformat(),
            0,
        )
        return datetime.fromisoformat(timestamp), version

    def insert(self, tx: Transaction, df: DataFrame, order: Sequence[str]) -> None:
        """Insert rows with new IDs assigned by ``order``. IDs of deleted rows are never reused."""
        if tx.has(self.table.name):
            insert_rows(tx, self.table, df, order)
            return
        history = self.history(tx)
        max_id = get_max_id(self.table, history.snapshot, history.changes)
        conformed_df = materialize(
            conform_to_schema(self.table.with_defaults(df), self.table, numbered=False)
        )
        capture.record_inserts(
            tx,
            self.table,
            add_row_numbers(conformed_df, self.table.key, order, after=max_id or 0),
        )

    def update(
        self, tx: Transaction, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Update the rows matching ``condition``. Unchanged rows produce no change records."""
        if tx.has(self.table.name):
            update_rows(tx, self.table, condition, assignments)
            return
        row_struct = struct(*self.table.columns)
        matched_df = self.read(tx).where(condition).withColumn("before", row_struct)
        self._commit(
            tx,
            apply_update(matched_df, self.table, lit(True), assignments).withColumn(
                "after", row_struct
            ),
        )

    def overwrite(self, tx: Transaction, df: DataFrame) -> None:
        """Overwrite the table with ``df``, recording only the differences. ``df`` must have one row per key."""
        self._commit(tx, capture.join_snapshots(self.table, self.read(tx), df))

    def compact(self, tx: Transaction, horizon: datetime) -> None:
        """Expire versions that were superseded as of ``horizon`` and disallow reads before it.

        The latest change per key up to the horizon is retained, including deletes, so a late-arriving change
        can't restore a deleted row. Duplicate changes are removed. The horizon never moves backwards.
        """
        history = self.history(tx)
        key = self.table.key
        horizon = max(horizon, self.horizon(tx)[0])
        capture.save_last_commit(tx, self.table, self.last_commit(tx))
        latest_at_horizon_df = materialize(
            latest_per_key(history.until(horizon).changes, [key], change_rank())
        )
        after_horizon_df = history.changes.where(
            col("changed_at") > timestamp_lit(horizon)
        ).distinct()
        tx.replace(self.feed.name, latest_at_horizon_df.unionByName(after_horizon_df))
        tx.replace(
            self._snapshot,
            history.snapshot.join(latest_at_horizon_df, key, "left_anti"),
        )
        tx.marks[self._horizon_mark] = [
            horizon.isoformat(),
            latest_at_horizon_df.agg(F.max("commit_version")).first()[0] or 0,
        ]

    def undo(self, tx: Transaction, start: datetime, end: datetime) -> DataFrame:
        """Revert the changes made from ``start`` (inclusive) to ``end`` (exclusive) in a new commit.

        Returns each affected key with its resulting values and an ``outcome``: RESTORED, REMOVED if it
        didn't exist before ``start``, or CONFLICT if it has changed again since and was not reverted.
        """
        changed_at = col("changed_at")
        affected_df = self.history(tx, start - timedelta.resolution).states(
            touched=(changed_at >= timestamp_lit(start))
            & (changed_at < timestamp_lit(end)),
            earlier=changed_at < timestamp_lit(start),
            before=lit(True),
        )
        has_conflict = col("last_changed_at") >= timestamp_lit(end)
        outcome = (
            when(has_conflict, "CONFLICT")
            .when(isnull("earlier"), "REMOVED")
            .otherwise("RESTORED")
        )
        after = when(has_conflict, col("before")).otherwise(col("earlier"))
        rollback_df = materialize(
            affected_df.select(
                self.table.key, outcome.alias("outcome"), "before", after.alias("after")
            )
        )
        self._commit(tx, rollback_df)
        return rollback_df.select(
            self.table.key,
            "outcome",
            *[f"after.{name}" for name in self.table.columns[1:]],
        )

    def clone(
        self, tx: Transaction, name: str, at: datetime | None = None
    ) -> TrackedTable:
        """Create an independent zero-copy clone of the table, optionally as of time ``at``."""
        clone, (horizon, version) = TrackedTable(
            self.table.renamed(name)
        ), self.horizon(tx)
        if at and at < horizon:
            raise ExpiredHistoryError(
                f"{self.table.name} can be cloned only from {horizon} on"
            )
        tx.clone(clone._snapshot, self._snapshot)
        tx.clone(
            clone.feed.name,
            self.feed.name,
            where=f"changed_at <= {timestamp_sql(at)}" if at else "true",
        )
        capture.save_last_commit(tx, clone.table, self.last_commit(tx))
        tx.marks[clone._horizon_mark] = [horizon.isoformat(), version]
        return clone

    def beside_clone(
        self, snapshot: Snapshot, clone: TrackedTable, *columns: str
    ) -> DataFrame:
        """Return each key's ``columns`` as ``source`` and ``clone`` structs, null where the key is missing.

        The base snapshot is read once for both tables, so neither may have been compacted since cloning.
        """
        history = self.history(snapshot).only(*columns)
        in_clone = col("in_clone")
        source_changes_df = history.changes.withColumn("in_clone", lit(False))
        clone_changes_df = clone.history(snapshot).changes.withColumn(
            "in_clone", lit(True)
        )
        return replace(
            history, changes=source_changes_df.unionByName(clone_changes_df)
        ).states(source=~in_clone, clone=in_clone)

    def _commit(self, tx: Transaction, before_after_df: DataFrame) -> None:
        capture.record_changes(tx, self.table, before_after_df)
        if tx.has(self.table.name):
            tx.replace(self.table.name, self.history(tx).state())


@dataclass(frozen=True)
class ChangeStream:
    """Tracks one consumer's offset in a tracked table's change feed."""

    name: str
    source: TrackedTable

    @property
    def _position(self) -> str:
        return f"change stream {self.name}"

    def open(self, tx: Transaction) -> None:
        """Initialize the offset to the table's latest commit. An already open stream keeps its offset."""
        if self._position not in tx.marks:
            self._move_to_end(tx)

    def has_pending(self, snapshot: Snapshot) -> bool:
        """Return whether there are commits after the offset, without reading any rows."""
        return (
            self.source.last_commit(snapshot).version > snapshot.marks[self._position]
        )

    def pending(self, snapshot: Snapshot) -> DataFrame:
        """Return the net changes since the offset without consuming them."""
        return self.source.history(snapshot).net_changes(
            old=self._consumed(snapshot), new=lit(True)
        )

    def consume_commits(self, tx: Transaction) -> DataFrame:
        """Like :meth:`consume`, but return every change record since the offset instead of the net changes."""
        changes_df = tx.read(self.source.feed.name).where(~self._consumed(tx))
        self._move_to_end(tx)
        return changes_df

    def consume(self, tx: Transaction) -> DataFrame:
        """Return the pending changes. The offset advances past them if and only if ``tx`` commits."""
        changes_df = self.pending(tx)
        self._move_to_end(tx)
        return changes_df

    def _consumed(self, snapshot: Snapshot) -> Column:
        if snapshot.marks[self._position] < self.source.horizon(snapshot)[1]:
            raise ExpiredHistoryError(
                f"Changes that stream {self.name} hasn't consumed have been compacted away"
            )
        return col("commit_version") <= snapshot.marks[self._position]

    def _move_to_end(self, tx: Transaction) -> None:
        tx.marks[self._position] = self.source.last_commit(tx).version
