"""Revenue by month and order status, updated incrementally as orders change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.database import Database, Snapshot, Transaction
from quayside.functions.money import zero_if_null, sum_amounts
from quayside.functions.times import start_of_month
from quayside.operators.frames import union_by_name
from quayside.operators.joins import left_join_small_to_large
from quayside.operators.replica import Replica
from quayside.schemas import ORDERS
from quayside.sizes import with_size_statistics
from quayside.streaming.tasks import Feed, Task

REVENUE_SUMMARY = "revenue_summary"

_ORDER_VALUES = "revenue_summary_order_values"
_SUMMED_ORDERS = Replica(ORDERS.renamed("revenue_summary_orders"))


def initialize_revenue_summary(
    tx: Transaction, orders_location: str, order_totals_df: DataFrame
) -> None:
    """Create the summary, if missing, from an orders snapshot and a fixed ``order_total`` per ``order_id``."""
    if not tx.has(REVENUE_SUMMARY):
        _SUMMED_ORDERS.start(tx, orders_location)
        tx.replace(_ORDER_VALUES, order_totals_df)
        tx.replace(
            REVENUE_SUMMARY,
            _aggregate_revenue(
                _with_revenue(tx, _signed_order_counts(_SUMMED_ORDERS.read(tx), 1))
            ),
        )


def revenue_task(db: Database, feed: Feed) -> Task:
    """Create a task that moves each changed order's count and revenue from its old group to its new group.

    Each order's latest change is committed with the summary, so stale or duplicate changes have no effect.
    """

    def update_summary(tx: Transaction, batch_df: DataFrame) -> None:
        changed_keys_df = with_size_statistics(batch_df.select(ORDERS.key).distinct())
        retractions_df = _signed_order_counts(
            _SUMMED_ORDERS.read(tx, changed_keys_df), -1
        )
        _SUMMED_ORDERS.merge(tx, batch_df)
        additions_df = _signed_order_counts(_SUMMED_ORDERS.read(tx, changed_keys_df), 1)
        deltas_df = _with_revenue(tx, retractions_df.unionByName(additions_df))
        tx.replace(
            REVENUE_SUMMARY,
            _aggregate_revenue(union_by_name([tx.read(REVENUE_SUMMARY), deltas_df])),
        )

    return Task(db, REVENUE_SUMMARY, feed.stream(), update_summary)


def _signed_order_counts(orders_df: DataFrame, sign: int) -> DataFrame:
    month = start_of_month(col("order_date")).alias("order_month")
    return orders_df.select(ORDERS.key, month, "status", lit(sign).alias("num_orders"))


def _with_revenue(snapshot: Snapshot, order_counts_df: DataFrame) -> DataFrame:
    joined_df = left_join_small_to_large(
        order_counts_df, snapshot.read(_ORDER_VALUES), ORDERS.key
    )
    return joined_df.selectExpr(
        "order_month", "status", "num_orders", "num_orders * order_total AS revenue"
    )


def _aggregate_revenue(df: DataFrame) -> DataFrame:
    agg_exprs = F.sum("num_orders").alias("num_orders"), zero_if_null(
        sum_amounts("revenue")
    ).alias("revenue")
    return df.groupBy("order_month", "status").agg(*agg_exprs).where("num_orders > 0")
