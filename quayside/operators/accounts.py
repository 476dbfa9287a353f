"""Deduplicate customer accounts by email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, min_by, when

from quayside.database import Transaction
from quayside.functions.text import normalize_email
from quayside.operators.joins import lookup_join, with_source_row_id
from quayside.operators.writes import overwrite_table, reserve_ids
from quayside.schemas import CUSTOMERS, ORDERS
from quayside.sizes import with_size_statistics
from quayside.workspace import materialize


def merge_duplicate_accounts(tx: Transaction) -> DataFrame:
    """Merge stored customers with the same email into the account with the lowest id, and reassign their orders.

    Emails are compared ignoring case and surrounding spaces, and must have a character on each side of an ``@``.
    The surviving record keeps its email, and takes the earliest signup date and the first non-null value of each
    name in id order. Merged ids are never reused. Returns the surviving records with their ``num_accounts``.
    """
    customers = tx.read(CUSTOMERS.name)
    email = normalize_email(col("email"))
    id_col = col("customer_id")
    accounts = customers.withColumn("shared_email", when(email.like("%_@_%"), email))
    merged_df = accounts.groupBy(
        "shared_email", when(isnull("shared_email"), id_col).alias("loner")
    ).agg(
        F.min(id_col).alias("customer_id"),
        *[
            min_by(name, when(isnotnull(name), id_col)).alias(name)
            for name in ("first_name", "last_name")
        ],
        min_by("email", id_col).alias("email"),
        F.min("signup_date").alias("signup_date"),
        count("*").alias("num_accounts"),
    )
    survivors = materialize(merged_df)

    merge_targets = with_size_statistics(
        survivors.where("num_accounts > 1").select(
            "shared_email", id_col.alias("survivor_id")
        )
    )
    matched_df = lookup_join(
        accounts.dropna(subset="shared_email"), merge_targets, "shared_email"
    )
    id_mapping = with_size_statistics(
        matched_df.where("customer_id != survivor_id").select(
            "customer_id", "survivor_id"
        )
    )
    orders = lookup_join(
        with_source_row_id(tx.read(ORDERS.name)), id_mapping, "customer_id", "left"
    )
    reserve_ids(tx, CUSTOMERS, customers)
    overwrite_table(tx, CUSTOMERS, survivors)
    overwrite_table(
        tx, ORDERS, orders.withColumn("customer_id", coalesce("survivor_id", id_col))
    )
    return survivors.select(*CUSTOMERS.columns, "num_accounts")
