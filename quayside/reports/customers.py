"""Customer reports: lifetime value, cohort retention and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    negative,
)

from quayside.functions.documents import extract_string
from quayside.functions.evaluation import with_pushdown_barrier
from quayside.functions.money import zero_if_null, sum_amounts
from quayside.functions.text import email_key
from quayside.functions.times import start_of_month
from quayside.operators.clustering import assign_clusters
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import SlicedOrder, running_sum
from quayside.operators.validation import STATUS, Validated
from quayside.reports.sales import Retail
from quayside.workspace import materialize


def summarize_purchases(retail: Retail) -> DataFrame:
    """Return the order count, first and last order dates, and revenue for each customer ID with orders."""
    return (
        retail.orders.join(retail.totals_per_order(), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("num_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            zero_if_null(sum_amounts("order_total")).alias("revenue"),
        )
    )


def compute_lifetime_value(retail: Retail) -> DataFrame:
    """Return each customer's purchase summary and ``revenue_rank``. Ties share a rank.

    Only distinct revenue values are ranked, in range partitions, so no single task sorts all customers.
    """
    customer_totals = materialize(
        retail.customers.select("customer_id")
        .join(summarize_purchases(retail), "customer_id", "left")
        .withColumns(
            {
                "num_orders": coalesce("num_orders", lit(0)),
                "revenue": zero_if_null("revenue"),
            }
        )
    )
    revenues = customer_totals.select(
        "revenue", negative("revenue").alias("descending")
    )
    tie_counts = revenues.groupBy("revenue", "descending").agg(count("*").alias("tied"))
    cumulative_counts = SlicedOrder(revenues, [], ["descending"]).scan(
        tie_counts, {"at_or_above": running_sum(col("tied"))}
    )
    ranks = cumulative_counts.selectExpr(
        "revenue", "at_or_above - tied + 1 AS revenue_rank"
    )
    return lookup_join(customer_totals, ranks, "revenue").select(
        *customer_totals.columns, "revenue_rank"
    )


def compute_revenue_by_status(retail: Retail, customers: Validated) -> DataFrame:
    """Return the customer count, order count and revenue for each validation status."""
    return (
        customers.rows.join(summarize_purchases(retail), "customer_id", "left")
        .groupBy(STATUS)
        .agg(
            count("*").alias("num_customers"),
            coalesce(F.sum("num_orders"), lit(0)).alias("num_orders"),
            zero_if_null(sum_amounts("revenue")).alias("revenue"),
        )
    )


def compute_cohort_retention(retail: Retail) -> DataFrame:
    """Return the fraction of each monthly signup cohort that ordered in the signup month and each later month."""
    cohort_members = retail.customers.where("signup_date IS NOT NULL").select(
        "customer_id", start_of_month(col("signup_date")).alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_counts = (
        retail.order_months()
        .select("customer_id", "order_month")
        .distinct()
        .join(cohort_members, "customer_id")
        .where("order_month >= cohort_month")
        .groupBy("cohort_month", "order_month")
        .agg(count("*").alias("active_customers"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").selectExpr(
        "cohort_month",
        "CAST(months_between(order_month, cohort_month) AS int) AS months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
    )


def segment_customers(retail: Retail, num_segments: int) -> DataFrame:
    """Cluster customers with orders on log-scaled recency, frequency and monetary (RFM) features."""
    recency = datediff(
        retail.orders.agg(F.max("order_date")).scalar(), "last_order_date"
    )
    rfm = materialize(
        summarize_purchases(retail)
        .join(retail.customers.select("customer_id"), "customer_id")
        .select("customer_id", recency.alias("recency_days"), "num_orders", "revenue")
    )
    features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in rfm.columns[1:]
    ]
    return assign_clusters(rfm, features, num_segments, "segment")


def match_directory_users(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Count directory records and matching customers for each email in the directory's ``document`` column."""
    emails = users.select(
        with_pushdown_barrier(extract_string(col("document"), "email")).alias("email")
    )
    users_by_email, customers_by_email = (
        df.groupBy(email_key(col("email")).alias("email_key"))
        for df in (emails, customers)
    )
    return (
        users_by_email.agg(count("*").alias("api_records"))
        .where("email_key IS NOT NULL")
        .join(
            customers_by_email.agg(
                count("*").alias("matching_customers"),
                F.min("customer_id").alias("customer_id"),
            ),
            "email_key",
            "left",
        )
        .fillna({"matching_customers": 0})
    )
