"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def zero_if_null(total: Column | str) -> Column:
    """Replace a null total with zero."""
    return coalesce(total, lit(0).cast(TOTAL_TYPE))
