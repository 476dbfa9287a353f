"""Maintain a current-state replica of an external table from its change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from quayside.database import Snapshot, Transaction
from quayside.declarations import Table
from quayside.operators.frames import latest_per_key
from quayside.operators.history import change_rank, is_insert
from quayside.operators.upsert import KeyedTable

_CHANGE_METADATA_TYPES = {
    "change_action": "string",
    "commit_version": "bigint",
    "change_id": "bigint",
}


class Replica:
    """Stores the latest change for each key, retaining deletes as tombstones.

    Merges are therefore idempotent and order-independent: a late-arriving change never overwrites a
    newer row or restores a deleted one.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        self.name = f"current_{table.name}"
        self._rows = KeyedTable(
            self.name,
            (table.key,),
            lambda df: latest_per_key(df, [table.key], change_rank()),
        )

    def exists(self, snapshot: Snapshot) -> bool:
        """Return whether the replica has been initialized or has had changes merged into it."""
        return self._rows.exists(snapshot)

    def start(self, tx: Transaction, snapshot_location: str) -> None:
        """Initialize from a Parquet snapshot if needed. Its rows are unversioned, so any change supersedes them."""
        if tx.has(self._rows.base):
            return
        metadata_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _CHANGE_METADATA_TYPES.items()
        )
        tx.link(
            self._rows.base,
            snapshot_location,
            f"{self.table.schema}, {metadata_schema}",
        )

    def merge(self, tx: Transaction, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes."""
        self._rows.upsert(
            tx, changes_df.select(*self.table.columns, *_CHANGE_METADATA_TYPES)
        )

    def read(self, snapshot: Snapshot, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``, which must be distinct.

        ``last_version`` is null for rows that have never changed.
        """
        df = (
            self._rows.read(snapshot)
            if keys_df is None
            else self._rows.read_keys(snapshot, keys_df)
        )
        current_df = df.where(isnull("change_action") | is_insert())
        return current_df.select(
            *self.table.columns, col("commit_version").alias("last_version")
        )
