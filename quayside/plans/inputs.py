"""Helpers for reading job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.ingest import retail
from quayside.operators.history import TableHistory
from quayside.reports.sales import Retail
from quayside.schemas import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ORDER_CHANGES,
    ORDERS,
    RETAIL_TABLES,
    STAGED_FILES,
)
from quayside.sources.rest import Fetch, recorded_fetch
from quayside.sources.stage import ScratchStage, Stage
from quayside.sources.tables import read_table, table_location

EXTERNAL_STORES = ("ext_blob", "ext_bucket", "ext_handover")

# Maps each stage of comma-delimited files to its feed definition.
RETAIL_FEEDS = {
    "new_customers": retail.NEW_CUSTOMERS,
    "new_orders": retail.NEW_ORDERS,
    "new_order_items": retail.NEW_ORDER_ITEMS,
    "price_lists": retail.NEW_PRICES,
}


def read_retail(spark: SparkSession, data_dir: str) -> Retail:
    """Read the four retail tables."""
    return Retail(*(read_table(spark, data_dir, table) for table in RETAIL_TABLES))


def read_customer_history(spark: SparkSession, data_dir: str) -> TableHistory:
    """Read the customers snapshot and its change feed."""
    return TableHistory(
        read_table(spark, data_dir, CUSTOMERS),
        read_table(spark, data_dir, CUSTOMER_CHANGES),
        CUSTOMERS.key,
    )


def read_order_history(spark: SparkSession, data_dir: str) -> TableHistory:
    """Read the orders snapshot and its change feed."""
    return TableHistory(
        read_table(spark, data_dir, ORDERS),
        read_table(spark, data_dir, ORDER_CHANGES),
        ORDERS.key,
    )


def directory_fetch(data_dir: str) -> Fetch:
    """Return a fetch function that replays the recorded user directory API responses."""
    return recorded_fetch(table_location(data_dir, "api_responses"))


def read_archived_files(
    spark: SparkSession, data_dir: str, stage_name: str
) -> DataFrame:
    """Read a stage's files, which are archived as rows of a single table in the data directory."""
    return read_table(spark, data_dir, STAGED_FILES).where(
        col("stage_name") == stage_name
    )


def restore_stage(
    spark: SparkSession, data_dir: str, stage_name: str, exact_times: bool = False
) -> Stage:
    """Materialize a stage's archived files in the shared directory.

    Jobs that select the latest record by upload time set ``exact_times``, because not every file system preserves
    exact modification times.
    """
    files = read_archived_files(spark, data_dir, stage_name)
    return ScratchStage(spark, upload_times=files if exact_times else None).put(files)
