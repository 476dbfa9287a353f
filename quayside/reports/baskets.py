"""Market basket analysis: products that are frequently bought together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, lit, row_number

from quayside.operators.joins import (
    SOURCE_ROW_ID_COLUMN,
    TILE_ROWS,
    lookup_join,
    join_many_to_many,
    reduce_hot_keys,
    with_source_row_id,
)
from quayside.reports.sales import Retail
from quayside.sizes import with_size_statistics, size_tasks_for_rows
from quayside.workspace import kept_in_place, materialize


def find_copurchased_products(retail: Retail, top_n: int) -> DataFrame:
    """Return each product's ``top_n`` co-purchased products by shared order count, with confidence and lift.

    Lines are shuffled by order once, and that partitioning is reused to deduplicate, join to orders and build pairs.
    Pair counts are partially aggregated before their shuffle, and a very large order's pairs are spread over all tasks.
    The task count scales with the number of lines, then of pairs, to keep the data per task bounded.
    """
    spark = retail.items.sparkSession
    n_rows = max(df.count() for df in (retail.items, retail.orders, retail.products))
    purchases = retail.items.where("quantity > 0").select("order_id", "product_id")
    with size_tasks_for_rows(spark, n_rows):
        matched_retail = replace(
            retail, items=materialize(_join_lines_to_products(retail, purchases))
        )
        shuffle_rows = max(n_rows, _estimate_shuffle_rows(purchases))
    with size_tasks_for_rows(spark, shuffle_rows), kept_in_place(
        _get_order_products(matched_retail)
    ) as items:
        product_counts = with_size_statistics(items.groupBy("product_id").count())
        basket_sizes = items.groupBy("order_id").agg(count("*").alias("size"))
        n_orders, n_pairs = basket_sizes.agg(
            count("*"), F.sum(col("size") * col("size"))
        ).first()
        with size_tasks_for_rows(spark, n_pairs or 0):
            return materialize(_rank_top_pairs(items, product_counts, n_orders, top_n))


def _join_lines_to_products(retail: Retail, purchases: DataFrame) -> DataFrame:
    """Inner join lines to products. ``listing`` distinguishes duplicate product id matches from duplicate lines."""

    def deduplicate_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy("order_id", "product_id").agg(
            F.min(SOURCE_ROW_ID_COLUMN).alias(SOURCE_ROW_ID_COLUMN)
        )

    lines = reduce_hot_keys(
        with_source_row_id(purchases),
        "order_id",
        deduplicate_lines,
        keys_like=purchases,
    )
    listing_expr = (
        "row_number() OVER (PARTITION BY product_id ORDER BY product_id) AS listing"
    )
    return retail.with_product(lines, listing_expr).drop(SOURCE_ROW_ID_COLUMN)


def _estimate_shuffle_rows(purchases: DataFrame) -> int:
    """Estimate the row count for sizing the shuffle by order. Pairs beyond an order's first tile go to other tasks."""
    size = least("count", lit(TILE_ROWS))
    return int(
        purchases.groupBy("order_id")
        .count()
        .agg(F.sum(size * (size + 1) / 2))
        .first()[0]
        or 0
    )


def _get_order_products(matched_retail: Retail) -> DataFrame:
    """Return the products of each existing order, with duplicate lines removed, partitioned by order."""
    # This window shares its shuffle and sort with the join, whereas distinct() would need an extra shuffle.
    window = Window.partitionBy("order_id").orderBy("product_id", "listing")
    lines = matched_retail.items.withColumn(
        "is_repeat", row_number().over(window) > F.rank().over(window)
    )
    deduplicated_lines = lines.where("NOT is_repeat").select("order_id", "product_id")
    return matched_retail.with_order(
        deduplicated_lines, matched_retail.orders.select("order_id")
    )


def _rank_top_pairs(
    items: DataFrame, product_counts: DataFrame, n_orders: int, top_n: int
) -> DataFrame:
    pairs = join_many_to_many(
        items,
        items.withColumnRenamed("product_id", "companion_id"),
        "order_id",
        same_keys=True,
    )
    # Pair counts are symmetric, so shuffle only one direction and add the reverse after aggregating.
    grouped_pairs = pairs.where("product_id < companion_id").groupBy(
        "product_id", "companion_id"
    )
    pair_counts = grouped_pairs.agg(count("*").alias("orders_together")).selectExpr(
        "stack(2, product_id, companion_id, companion_id, product_id) AS (product_id, companion_id)",
        "orders_together",
    )
    rank = row_number().over(
        Window.partitionBy("product_id").orderBy(
            desc("orders_together"), "companion_id"
        )
    )
    ranked = pair_counts.withColumn("companion_rank", rank)
    top_pairs = ranked.where(col("companion_rank") <= top_n).join(
        product_counts.toDF("product_id", "own_orders"), "product_id"
    )

    companion_counts = product_counts.toDF("companion_id", "companion_orders")
    companion_keys = items.selectExpr("product_id AS companion_id")
    confidence = col("orders_together") / col("own_orders")
    return lookup_join(
        top_pairs, companion_counts, "companion_id", keys_like=companion_keys
    ).select(
        "product_id",
        "companion_id",
        "companion_rank",
        "orders_together",
        confidence.alias("confidence"),
        expr(
            f"double(orders_together) * {n_orders} / (double(own_orders) * companion_orders) AS lift"
        ),
    )
