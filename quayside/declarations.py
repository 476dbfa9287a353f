"""Table specifications: column types, defaults, constraints and computed columns.

Parquet enforces none of these, so the specs translate them into column expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, length, lit, struct, when

NULL_VALUE = "NULL_VALUE"
TOO_LONG = "TOO_LONG"
OUT_OF_RANGE = "OUT_OF_RANGE"
BAD_VALUE = "BAD_VALUE"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``default`` and ``computed`` are SQL expressions."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    computed: str | None = None
    auto_number: bool = False
    references: str | None = None

    def default_value(self) -> Column:
        """Return the value to use when an insert omits this column."""
        return expr(f"CAST({self.default or 'NULL'} AS {self.type})")

    @property
    def value_sql(self) -> str:
        """The column's SQL expression. A computed column is derived from its row and is null if the cast fails."""
        return (
            f"TRY_CAST({self.computed} AS {self.type})" if self.computed else self.name
        )


class ValidationCheck(NamedTuple):
    """A row-level check. ``broken`` is true for rows that violate it."""

    error_code: str
    column_name: str | None
    broken: Column


def first_error(checks: Iterable[ValidationCheck]) -> Column:
    """Return the ``error_code`` and ``column_name`` of a row's first failed check, or null if all pass."""
    errors = [
        when(
            check.broken,
            struct(lit(check.error_code), lit(check.column_name).cast("string")),
        )
        for check in checks
    ]
    return coalesce(*errors, lit(None)).cast(
        "struct<error_code: string, column_name: string>"
    )


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key; key constraints are reported on, not enforced."""

    name: str
    fields: tuple[ColumnSpec, ...]

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a spec from the schema of ``df``, with no constraints."""
        return cls(name, tuple(ColumnSpec(*column) for column in df.dtypes))

    def __getitem__(self, name: str) -> ColumnSpec:
        return {field.name: field for field in self.fields}[name]

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The names of all columns."""
        return [field.name for field in self.fields]

    @property
    def supplied_fields(self) -> list[ColumnSpec]:
        """The columns supplied by the writer, excluding auto-increment and computed columns."""
        return [
            field for field in self.fields if not (field.auto_number or field.computed)
        ]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def renamed(self, name: str) -> Table:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def without_computed(self) -> Table:
        """Return a copy without computed columns, matching the schema that source systems provide."""
        return replace(
            self, fields=tuple(field for field in self.fields if not field.computed)
        )

    def of_any_length(self) -> Table:
        """Return a copy without length constraints, for repairing values ingested without validation."""
        return replace(
            self, fields=tuple(replace(field, max_length=None) for field in self.fields)
        )

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Add columns missing from ``df`` with their default values. Nulls in existing columns are preserved."""
        missing_fields = [
            field for field in self.supplied_fields if field.name not in df.columns
        ]
        return df.select(
            "*", *[field.default_value().alias(field.name) for field in missing_fields]
        )

    def with_computed(self, df: DataFrame) -> DataFrame:
        """Add or refresh the computed columns."""
        computed_columns = {
            field.name: expr(field.value_sql) for field in self.fields if field.computed
        }
        return df.withColumns(computed_columns) if computed_columns else df

    def checks(self, numbered: bool = True) -> list[ValidationCheck]:
        """Return the constraint checks in column order. Pass ``numbered=False`` for rows not yet assigned an ID."""
        checks = []
        for field in self.fields:
            if field.required or (field.auto_number and numbered):
                checks.append(
                    ValidationCheck(NULL_VALUE, field.name, isnull(field.name))
                )
            if field.max_length is not None:
                checks.append(
                    ValidationCheck(
                        TOO_LONG, field.name, length(field.name) > field.max_length
                    )
                )
            if field.computed:
                overflows = expr(
                    f"({field.computed}) IS NOT NULL AND {field.value_sql} IS NULL"
                )
                checks.append(ValidationCheck(OUT_OF_RANGE, field.name, overflows))
        return checks
