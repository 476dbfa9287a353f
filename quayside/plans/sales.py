"""Reports on orders, revenue and customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.inputs import read_retail
from quayside.reports import baskets, customers, orders, sales
from quayside.schemas import ORDER_ITEMS
from quayside.sources.tables import read_table


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its date, status, customer name and product name, sorted by order.

    Uses the price paid rather than the list price. Line totals are null on overflow. Lines with an unknown order,
    customer or product are excluded.
    """
    return sales.order_details(read_retail(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the line totals of each order, regardless of status, sorted by order.

    Orders with no lines or an unknown customer are excluded. Line totals that overflow are omitted from the sum.
    """
    return sales.order_totals(read_retail(spark, data_dir))


def revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate TPC-H order count and revenue by customer nation, highest revenue first.

    Prices are rounded to cents and summed exactly. Orders without a valid price are still counted.
    """
    return sales.revenue_by_nation(
        *(
            read_table(spark, data_dir, name)
            for name in ("customer", "orders", "nation")
        )
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line count, distinct order count and revenue by category and month, by category, and overall.

    ``rollup_level`` (MONTH, CATEGORY or ALL) distinguishes subtotals from rows for products with a null category.
    Lines with an unknown order or product are excluded.
    """
    return sales.category_rollup(read_retail(spark, data_dir))


def top_products_per_category(
    spark: SparkSession, data_dir: str, per_category: int = 5
) -> DataFrame:
    """Return the top products by revenue in each category, and how often they were discounted.

    Ties are broken by ascending product ID. ``lines_below_list`` counts the lines sold below list price. Lines
    with an unknown order or a total that overflows are excluded.
    """
    return sales.top_products(read_retail(spark, data_dir), per_category)


def products_bought_together(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Find the ``top`` most frequently co-purchased products for each product, for recommendations.

    A product counts once per order if any of its lines has a positive quantity; unknown orders and products are
    excluded. Ties are broken by ascending ID. ``confidence`` is the share of the product's orders that contain the
    co-purchased product, and ``lift`` divides that by the co-purchased product's share of all orders.
    """
    return baskets.find_copurchased_products(read_retail(spark, data_dir), top)


def category_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category.

    Both counts are approximate, with a standard error below 1%, to avoid shuffling every buyer once per month.
    Line counts are exact.
    """
    return sales.category_buyers(read_retail(spark, data_dir))


def frequent_products_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the products that appear on at least ``min_share`` of all order lines.

    These are the best sellers, and also the hot keys that cause join skew. Counts are approximate, so products
    slightly below the threshold may be included.
    """
    return sales.frequent_products(read_table(spark, data_dir, ORDER_ITEMS), min_share)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime revenue, with their order count and first and last order dates.

    Includes orders of any status. Customers without orders have zero revenue, and ties share a rank.
    """
    return customers.compute_lifetime_value(read_retail(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly signup cohort.

    Returns one row per cohort and month offset with at least one order. ``retention`` is the share of the whole
    cohort that ordered in that month. Orders placed before the signup month are excluded.
    """
    return customers.compute_cohort_retention(read_retail(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Cluster purchasing customers into ``count`` segments for targeted marketing.

    Runs k-means on log-transformed, scaled RFM features: days since the last order, order count and revenue.
    Segment numbers do not imply a ranking.
    """
    return customers.segment_customers(read_retail(spark, data_dir), count)


def order_cancel_risk(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the cancellation probability of orders placed on or after ``train_before``.

    Trains a logistic regression on earlier orders only. The features are line count, whether the customer's email
    is invalid, and days since signup. The ``was_cancelled`` label is returned for evaluating the predictions.
    """
    return orders.predict_cancel_risk(read_retail(spark, data_dir), train_before)
