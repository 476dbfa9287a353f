"""Monitor credit usage against the monthly quota from a stream of meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.database import Database, Snapshot
from quayside.functions.money import TOTAL_TYPE, sum_amounts
from quayside.operators.upsert import KeyedTable
from quayside.reports.credits import (
    MONTHLY_QUOTA,
    WAREHOUSE_MONTH,
    Quota,
    get_valid_readings,
)
from quayside.streaming.tasks import Feed, Task, totals_task

MONTHLY_USAGE = KeyedTable(
    "monthly_usage",
    WAREHOUSE_MONTH,
    lambda df: df.groupBy(*WAREHOUSE_MONTH).agg(
        F.sum("readings").alias("readings"),
        F.max("last_used_at").alias("last_used_at"),
        sum_amounts("credits_used").alias("credits_used"),
    ),
)


def usage_task(db: Database, feed: Feed) -> Task:
    """Create a task that maintains :data:`MONTHLY_USAGE`. Late readings count toward their event-time month."""
    increments_df = get_valid_readings(feed.stream()).select(
        "usage_id",
        *WAREHOUSE_MONTH,
        lit(1).cast("bigint").alias("readings"),
        col("used_at").alias("last_used_at"),
        col("credits").cast(TOTAL_TYPE).alias("credits_used"),
    )
    return totals_task(db, MONTHLY_USAGE, increments_df, "usage_id", "last_used_at")


def get_quota_states(snapshot: Snapshot, quota: Quota = MONTHLY_QUOTA) -> DataFrame:
    """Return monthly usage per warehouse with its ``quota_state``: the highest alert level reached, or OK."""
    return MONTHLY_USAGE.read(snapshot).withColumn(
        "quota_state", quota.state(col("credits_used"))
    )
