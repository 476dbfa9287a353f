"""Jobs that ingest and analyze data from the user directory REST API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.database import Database
from quayside.ingest.directory import (
    CURRENT_USERS,
    ingest_users,
    ingested_users,
    merge_users,
)
from quayside.operators.profiling import profile_json_paths
from quayside.plans.inputs import directory_fetch
from quayside.reports.customers import match_directory_users
from quayside.schemas import CUSTOMERS
from quayside.sources.rest import fetch_health, reply_documents
from quayside.sources.tables import read_table


def api_users_ingest(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the directory's documents and return four extracted fields.

    Full documents are stored so that other fields can be extracted later without refetching. Only responses with
    status 200 and valid JSON are ingested. Returns one row per document. Missing values are null, and non-string
    values are serialized as JSON.
    """
    db = Database(spark, database)
    with db.transaction() as tx:
        ingest_users(tx, directory_fetch(data_dir))
    return ingested_users(db.snapshot())


def api_users_upsert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert directory users into a table with one row per user id.

    All values come from the most recently fetched document, regardless of merge order, and each response is
    counted once. Rows also track when and how often the user was seen. Documents without an integer id are
    excluded.
    """
    db = Database(spark, database)
    with db.transaction() as tx:
        merge_users(tx, directory_fetch(data_dir)(spark))
    return CURRENT_USERS.read(db.snapshot()).drop("response_id", "element_no")


def api_users_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match directory users to customers by email to distinguish prospects from existing customers.

    Emails are trimmed, compared case-insensitively and must contain an ``@``. Returns one row per directory email
    with its document count, matching customer count and lowest matching customer id.
    """
    users = reply_documents(directory_fetch(data_dir)(spark))
    return match_directory_users(users, read_table(spark, data_dir, CUSTOMERS))


def api_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch outcomes per directory page and flag the pages that need refetching.

    Ingestion skips timeouts, HTTP errors and malformed bodies, so stale pages would otherwise go unnoticed.
    """
    return fetch_health(directory_fetch(data_dir)(spark))


def json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths in the directory's documents to detect schema drift.

    Returns one row per path and JSON type, at any depth, with value and document counts and the first and last
    fetch time. ``$`` is the document root, and ``[]`` denotes any array element.
    """
    return profile_json_paths(
        reply_documents(directory_fetch(data_dir)(spark)), "document", "fetched_at"
    )
