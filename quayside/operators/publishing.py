"""Publish related tables, enforcing validation rules and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from quayside.database import Transaction
from quayside.declarations import Table
from quayside.operators.audit import count_rows, log_runs
from quayside.operators.joins import lookup_join, with_source_row_id
from quayside.operators.validation import PASS, Validator, rejects_table
from quayside.workspace import materialize


def clean_table_name(table_name: str) -> str:
    """Return the name of the table that holds the published rows of ``table_name``."""
    return f"{table_name}_clean"


def publish_clean_tables(
    tx: Transaction, sources: Mapping[Table, DataFrame], rules_df: DataFrame
) -> None:
    """Overwrite each source's clean and rejects tables and log audit counts.

    ``sources`` must list parent tables before their children. Each rejected row has a ``cause`` and a ``detail``:
    RULE with the fail code, or else ORPHAN or PARENT_WITHHELD with the parent table of the first foreign key
    that matches no published row.
    """
    validated_dfs: dict[str, DataFrame] = {}
    for table, df in sources.items():
        validated_dfs[table.name] = validated_df = materialize(
            _with_reject_reason(table, df, rules_df, validated_dfs)
        )
        tx.replace(
            clean_table_name(table.name),
            validated_df.where("cause IS NULL").select(*df.columns),
        )
        tx.replace(rejects_table(table.name), validated_df.where("cause IS NOT NULL"))
    log_runs(
        tx,
        {
            name: count_rows(df, isnotnull("cause"))
            for name, df in validated_dfs.items()
        },
    )


def _with_reject_reason(
    table: Table,
    df: DataFrame,
    rules_df: DataFrame,
    parent_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    status = Validator(table.name, df.columns, rules_df).status()
    reasons = [when(status != PASS, _make_reject_reason(lit("RULE"), status))]
    joined_df = with_source_row_id(df)
    for field in (field for field in table.fields if field.references):
        parent_df = parent_dfs[field.references]
        parent_rejected_col = f"_{field.name}_withheld"
        parent_status_df = parent_df.select(
            parent_df.columns[0], isnotnull("cause")
        ).toDF(field.name, parent_rejected_col)
        joined_df = lookup_join(
            joined_df, parent_status_df, field.name, "left", keys_like=df
        )
        cause = when(isnull(parent_rejected_col), "ORPHAN").when(
            col(parent_rejected_col), "PARENT_WITHHELD"
        )
        reasons.append(
            when(cause.isNotNull(), _make_reject_reason(cause, lit(field.references)))
        )
    return joined_df.withColumn("_reason", coalesce(*reasons)).select(
        *df.columns, "_reason.*"
    )


def _make_reject_reason(cause: Column, detail: Column) -> Column:
    return struct(cause.alias("cause"), detail.alias("detail"))
