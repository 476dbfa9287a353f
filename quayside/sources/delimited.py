"""Delimited file formats and parsing of their lines against a table schema.

Spark's CSV reader implicitly trims, unquotes and pads fields, and hides field count mismatches after column
pruning. A load must report exactly which line was invalid and why, so lines are read as raw text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    min_by,
    size,
    split,
    struct,
    when,
)

from quayside.declarations import BAD_VALUE, ValidationCheck, Table, first_error
from quayside.functions.text import try_parse
from quayside.operators.frames import union_by_name
from quayside.operators.joins import lookup_join
from quayside.workspace import materialize

TOO_MANY_FIELDS = "TOO_MANY_FIELDS"
TOO_FEW_FIELDS = "TOO_FEW_FIELDS"


@dataclass(frozen=True)
class DelimitedFormat:
    """Parsing options for delimited files. There is no quoting, escaping or trimming, and blank lines are skipped."""

    delimiter: str
    header_lines: int = 1
    null_spellings: tuple[str, ...] = ("",)

    def with_fields(self, lines: DataFrame) -> DataFrame:
        """Split each line on the delimiter into a ``fields`` array column."""
        return lines.withColumn("fields", split("line", re.escape(self.delimiter)))

    def field(self, index: int) -> Column:
        """Return the field at a zero-based ``index``, or null if it is missing or matches a null marker."""
        raw_value = get("fields", index)
        return when(~raw_value.isin(*self.null_spellings), raw_value)


# The two predefined formats for incoming files.
PIPE_FORMAT = DelimitedFormat("|")
COMMA_FORMAT = DelimitedFormat(",", null_spellings=("", "NULL", "null"))


class _SchemaBinding:
    """Maps a line's fields by position to a table's writer-supplied columns.

    Trailing columns that have a default may be omitted. ``checks`` lists the validations in order:
    field count, type conversion, then table constraints.
    """

    def __init__(self, file_format: DelimitedFormat, table: Table) -> None:
        self._format = file_format
        self._table = table
        self._values: list[Column] = []
        self.columns = [field.name for field in table.fields if not field.auto_number]

        fields = table.supplied_fields
        field_count = size("fields")
        min_fields = max(
            (
                position
                for position, field in enumerate(fields, start=1)
                if field.default is None
            ),
            default=1,
        )
        self.checks = [
            ValidationCheck(TOO_MANY_FIELDS, None, field_count > len(fields)),
            ValidationCheck(TOO_FEW_FIELDS, None, field_count < min_fields),
        ]
        for index, field in enumerate(fields):
            raw_value = file_format.field(index)
            value = try_parse(raw_value, field.type)
            if field.type != "string":
                self.checks.append(
                    ValidationCheck(
                        BAD_VALUE,
                        field.name,
                        raw_value.isNotNull() & isnull(field.name),
                    )
                )
            if index >= min_fields:
                value = when(field_count > index, value).otherwise(
                    field.default_value()
                )
            self._values.append(value.alias(field.name))
        self.checks += table.checks(numbered=False)

    def typed(self, lines: DataFrame) -> DataFrame:
        """Parse each line and add the table's ``columns``. Values that fail type conversion become null."""
        return self._table.with_computed(
            self._format.with_fields(lines).select("*", *self._values)
        )


class _Batch(NamedTuple):
    """The materialized lines of a batch of files, with one row of statistics per file, split and bucket (``part``)."""

    lines: DataFrame
    parts: DataFrame


class LandedFiles:
    """Batches of complete files, parsed and validated against ``table`` once and materialized in shared storage.

    Materializing ensures every later pass sees the same typed values. Only invalid lines keep their raw text.
    Large files are read in parallel, and only aggregated counts are shuffled to locate headers and compute per-file
    totals. Without a ``table``, all lines are kept as raw text and validation is skipped.
    """

    def __init__(
        self,
        batches: Iterable[DataFrame],
        file_format: DelimitedFormat,
        table: Table | None = None,
    ) -> None:
        self._format = file_format
        self._binding = _SchemaBinding(file_format, table) if table else None
        validated_batches = (materialize(self._checked(lines)) for lines in batches)
        self._batches = [
            _Batch(lines, materialize(self._tallied(lines)))
            for lines in validated_batches
        ]

    def file_counts(self) -> DataFrame:
        """Return each file's total (``rows_parsed``) and invalid (``errors_seen``) record counts."""
        first_parts = union_by_name(batch.parts for batch in self._batches).where(
            "first_line_no = 1"
        )
        return first_parts.select("file_path", "rows_parsed", "errors_seen")

    def broken_files(self) -> DataFrame:
        """Return the ``file_path`` of each file with at least one invalid record."""
        return self.file_counts().where("errors_seen > 0").select("file_path")

    def records(self) -> DataFrame:
        """Return all records with their ``fields`` array. Only for files loaded without a table schema."""
        return self._format.with_fields(self._record_lines())

    def good_records(self) -> DataFrame:
        """Return valid records as typed columns, with ``file_path``, ``modified_at`` and a sortable ``position``."""
        position = struct("split_start", "row").alias("position")
        valid_lines = self._record_lines().where("error_code IS NULL")
        return valid_lines.select(
            "file_path", "modified_at", position, *self._binding.columns
        )

    def bad_records(self) -> DataFrame:
        """Return the file path, line number, first validation error and raw text of each invalid record."""
        invalid_lines = self.numbered_lines("error_code IS NOT NULL").where(
            col("line_no") > self._format.header_lines
        )
        return invalid_lines.selectExpr(
            "file_path",
            "line_no",
            "error_code",
            "column_name",
            "line AS rejected_record",
        )

    def numbered_lines(self, condition: str = "true") -> DataFrame:
        """Return the lines matching a SQL condition, with their one-based ``line_no`` within the file."""
        join_keys = ["file_path", "split_start", "part"]
        lines_with_offsets = (
            lookup_join(
                lines.where(condition),
                parts.selectExpr(*join_keys, "first_line_no - first_row AS shift"),
                join_keys,
            )
            for lines, parts in self._batches
        )
        return union_by_name(lines_with_offsets).selectExpr(
            "*", "row + shift AS line_no"
        )

    def _record_lines(self) -> DataFrame:
        """Return all lines except headers and blank lines.

        A batch has a bounded number of files, so header row IDs are broadcast to avoid shuffling the lines.
        """
        is_header = col("first_line_no") <= self._format.header_lines
        return union_by_name(
            lines.join(
                broadcast(parts.where(is_header).selectExpr("first_row AS row")),
                "row",
                "left_anti",
            )
            for lines, parts in self._batches
        ).where("is_filled")

    def _checked(self, lines: DataFrame) -> DataFrame:
        # Assign a split's lines round-robin to one bucket per header line, so each header line is first in its bucket.
        bucket = col("row") % max(self._format.header_lines, 1)
        annotated = lines.withColumns(
            {"part": bucket, "is_filled": col("line").rlike(r"(?U)\S")}
        )
        if not self._binding:
            return annotated.withColumn("error", first_error([])).select(
                *annotated.columns, "error.*"
            )
        error = when(col("is_filled"), first_error(self._binding.checks))
        validated = self._binding.typed(annotated).withColumn("error", error)
        pruned = validated.withColumn("line", when(isnotnull("error"), col("line")))
        return pruned.select(*annotated.columns, "error.*", *self._binding.columns)

    def _tallied(self, lines: DataFrame) -> DataFrame:
        """Return one row per file, split and bucket, with its first row ID, first line number and file-level counts."""
        is_non_blank = expr("int(is_filled)")
        is_invalid = expr("int(error_code IS NOT NULL)")
        part_stats = lines.groupBy("file_path", "split_start", "part").agg(
            count("*").alias("lines"),
            F.min("row").alias("first_row"),
            F.max("row").alias("last_row"),
            F.sum(is_non_blank).alias("filled"),
            F.sum(is_invalid).alias("bad"),
            min_by(is_non_blank, "row").alias("first_filled"),
            min_by(is_invalid, "row").alias("first_bad"),
        )
        file_window = Window.partitionBy("file_path")
        cumulative_window = file_window.orderBy("split_start")
        last_row_of_split = F.max("last_row").over(cumulative_window.rangeBetween(0, 0))
        line_no = (
            F.sum("lines").over(cumulative_window)
            - last_row_of_split
            + col("first_row")
        )
        is_header = f"first_line_no <= {self._format.header_lines}"
        return part_stats.withColumn("first_line_no", line_no).select(
            "file_path",
            "split_start",
            "part",
            "first_row",
            "first_line_no",
            F.sum(expr(f"filled - IF({is_header}, first_filled, 0)"))
            .over(file_window)
            .alias("rows_parsed"),
            F.sum(expr(f"bad - IF({is_header}, first_bad, 0)"))
            .over(file_window)
            .alias("errors_seen"),
        )
