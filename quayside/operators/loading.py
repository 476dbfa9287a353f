"""Exactly-once loading of staged files, with load history and error logging.

A load appends to two audit tables for its target: ``<table>_load_history``, one row per file attempted,
and ``<table>_load_errors``, one row per bad record. Both are committed in the same transaction as the
data, so an interrupted load is safe to rerun. A file is identified by its stage and path: once
loaded, it isn't read again even if its contents change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from quayside.database import Snapshot, Transaction
from quayside.declarations import Table
from quayside.operators.frames import union_by_name
from quayside.operators.joins import lookup_join
from quayside.operators.writes import append_with_sequential_ids
from quayside.sizes import with_size_statistics
from quayside.sources.delimited import DelimitedFormat, LandedFiles
from quayside.sources.json_text import one_row_per_document, with_documents
from quayside.sources.stage import Stage
from quayside.workspace import materialize

LOADED = "LOADED"
PARTLY_LOADED = "PARTLY_LOADED"
SKIPPED = "SKIPPED"

# Sorts accepted records by file, then by line.
FILE_ORDER = ("file_path", "position")


class OnError(Enum):
    """How to handle a bad record: abort the load, skip its file, or skip only the record."""

    ABORT = "abort"
    SKIP_FILE = "skip_file"
    SKIP_RECORD = "skip_record"


class LoadAborted(RuntimeError):
    """Raised when a load with ``OnError.ABORT`` encounters a bad record. Nothing is written."""


@dataclass(frozen=True)
class FileFeed:
    """Configuration for selecting and parsing the staged files to load into a table."""

    table: Table
    file_format: DelimitedFormat
    pattern: str | None = None
    on_error: OnError = OnError.ABORT

    @property
    def issues_ids(self) -> bool:
        """Whether the table auto-generates ids for loaded rows."""
        return self.table[self.table.key].auto_number

    @property
    def stored_schema(self) -> str:
        """The target table's schema. Includes ``file_path`` for lineage when ids aren't auto-generated."""
        return (
            self.table.schema
            if self.issues_ids
            else f"file_path string, {self.table.schema}"
        )

    def land(self, stage: Stage) -> LandedFiles:
        """Read and validate all of the feed's files without loading them."""
        return LandedFiles(
            stage.line_batches(self.pattern), self.file_format, self.table
        )


class LoadResult(NamedTuple):
    """A load's id and the rows that it accepted."""

    load_id: str
    rows: DataFrame


def load_files(
    tx: Transaction, stage: Stage, feed: FileFeed, path_prefix: str = ""
) -> LoadResult:
    """Append the records from files that haven't been loaded into the table yet.

    ``path_prefix`` restricts the load to matching paths. It can be a file, a directory or a partial name.
    """
    return append_load(tx, feed, ingest_files(tx, stage, feed, path_prefix))


def append_load(tx: Transaction, feed: FileFeed, load: LoadResult) -> LoadResult:
    """Append accepted records and return them as stored. Ids are assigned in file and line order."""
    table = feed.table
    if feed.issues_ids:
        stored = append_with_sequential_ids(tx, table, load.rows, FILE_ORDER)
    else:
        stored = tx.append(table.name, load.rows.select("file_path", *table.columns))
    return LoadResult(load.load_id, stored.result())


def ingest_files(
    tx: Transaction, stage: Stage, feed: FileFeed, path_prefix: str = ""
) -> LoadResult:
    """Return the valid records from files not yet loaded, for the caller to write within ``tx``.

    Files skipped by an earlier load are retried; files already loaded aren't opened.
    """
    loaded_files = get_loaded_files(tx, stage, feed.table.name)
    return ingest_lines(
        tx, stage, feed, stage.line_batches(feed.pattern, loaded_files, path_prefix)
    )


def ingest_lines(
    tx: Transaction, stage: Stage, feed: FileFeed, batches: Iterable[DataFrame]
) -> LoadResult:
    """Validate batches of lines from staged files, log the outcome, and return the records to load.

    Each record includes its ``file_path``, ``modified_at`` and ``position``.
    """
    load_id = uuid.uuid4().hex
    landed = LandedFiles(batches, feed.file_format, feed.table)
    valid_records = landed.good_records()
    bad_records = landed.bad_records()
    if feed.on_error is OnError.ABORT:
        if first_error := bad_records.orderBy("file_path", "line_no").first():
            raise LoadAborted(
                f"{first_error.error_code} in line {first_error.line_no} of {first_error.file_path}"
            )
        bad_records = bad_records.limit(0)
    tx.append(
        _errors_table_name(feed.table.name),
        bad_records.select(lit(load_id).alias("load_id"), "*"),
    )
    tx.append(
        _history_table_name(feed.table.name),
        _build_load_outcomes(load_id, stage, landed.file_counts(), feed.on_error),
    )
    if feed.on_error is OnError.SKIP_FILE:
        valid_records = lookup_join(
            valid_records,
            with_size_statistics(landed.broken_files()),
            "file_path",
            "left_anti",
        )
    return LoadResult(load_id, valid_records)


def delivery_order() -> Column:
    """Return a sort key for accepted records that ranks the most recently delivered highest."""
    return struct("modified_at", *FILE_ORDER)


def load_json_files(
    tx: Transaction,
    stage: Stage,
    table: str,
    pattern: str | None = None,
    path_prefix: str = "",
) -> LoadResult:
    """Append one ``json_data`` variant per top-level array element of each new file, skipping malformed files."""

    def parse_batch(batch: DataFrame) -> DataFrame:
        files = with_documents(
            batch.select("file_path", "text"), "text", origin="file_path"
        )
        return materialize(
            one_row_per_document(
                files.withColumn("is_broken", isnull("documents")), keep_empty=True
            )
        )

    load_id = uuid.uuid4().hex
    parsed = union_by_name(
        map(
            parse_batch,
            stage.text_batches(
                pattern, get_loaded_files(tx, stage, table), path_prefix
            ),
        )
    )
    file_counts = parsed.groupBy("file_path").agg(
        count("element_no").alias("rows_parsed"),
        count_if("is_broken").alias("errors_seen"),
    )
    tx.append(
        _history_table_name(table),
        _build_load_outcomes(load_id, stage, file_counts, OnError.SKIP_FILE),
    )
    documents = parsed.where("element_no IS NOT NULL").selectExpr(
        "file_path", "element_no", "document AS json_data"
    )
    return LoadResult(load_id, tx.append(table, documents).result())


def dry_run(stage: Stage, feed: FileFeed) -> DataFrame:
    """Summarize what a load would reject, by error code and column: record and file counts, and the first bad record."""
    bad_records = feed.land(stage).bad_records()
    error_summary = bad_records.groupBy("error_code", "column_name").agg(
        count("*").alias("bad_records"),
        count_distinct("file_path").alias("files_affected"),
        F.min(struct("file_path", "line_no", "rejected_record")).alias("first"),
    )
    return error_summary.select(
        lit(feed.table.name).alias("table_name"), "*", "first.*"
    ).drop("first")


def get_load_errors(snapshot: Snapshot, table: str, load_id: str) -> DataFrame:
    """Return the bad records from a previous load of delimited files, with their location, error and raw text."""
    return snapshot.read(_errors_table_name(table)).where(col("load_id") == load_id)


def get_load_report(snapshot: Snapshot, table: str, load_id: str) -> DataFrame:
    """Return the per-file outcome of a previous load."""
    return (
        snapshot.read(_history_table_name(table))
        .where(col("load_id") == load_id)
        .drop("stage")
    )


def get_loaded_files(snapshot: Snapshot, stage: Stage, table: str) -> DataFrame | None:
    """Return the ``file_path`` of every file loaded into the table from the stage, or None before its first load."""
    if not snapshot.has(_history_table_name(table)):
        return None
    is_loaded = (col("stage") == stage.name) & (col("load_status") != SKIPPED)
    return (
        snapshot.read(_history_table_name(table)).where(is_loaded).select("file_path")
    )


def reset_load_history(tx: Transaction, table: str) -> None:
    """Truncate the load history so that a rebuilt table can reload all files."""
    if tx.has(_history_table_name(table)):
        tx.truncate(_history_table_name(table))


def _errors_table_name(table: str) -> str:
    return f"{table}_load_errors"


def _history_table_name(table: str) -> str:
    return f"{table}_load_history"


def _build_load_outcomes(
    load_id: str, stage: Stage, file_counts: DataFrame, on_error: OnError
) -> DataFrame:
    parsed_count = col("rows_parsed")
    error_count = col("errors_seen")
    status = when(error_count == 0, LOADED).otherwise(
        PARTLY_LOADED if on_error is OnError.SKIP_RECORD else SKIPPED
    )
    return file_counts.select(
        lit(load_id).alias("load_id"),
        lit(stage.name).alias("stage"),
        "file_path",
        status.alias("load_status"),
        parsed_count,
        when(status == SKIPPED, 0)
        .otherwise(parsed_count - error_count)
        .alias("rows_loaded"),
        error_count,
    )
