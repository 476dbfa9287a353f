"""Load rule definitions from a rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lower

MAX_RULES = 10_000


def get_rules_for_table(
    rules_df: DataFrame, table_name: str, order_col: str
) -> list[Row]:
    """Collect the rules whose ``source_table`` matches ``table_name`` (case-insensitive), sorted by ``order_col``.

    Rules become column expressions, so they are capped at ``MAX_RULES``; exceeding it raises ``ValueError``.
    Filter inactive and invalid rules out of ``rules_df`` first.
    """
    rules = (
        rules_df.where(lower("source_table") == table_name.lower())
        .orderBy(order_col)
        .take(MAX_RULES + 1)
    )
    if len(rules) > MAX_RULES:
        raise ValueError(f"{table_name} has more than {MAX_RULES} rules")
    return rules
