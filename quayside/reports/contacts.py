"""Identity resolution for contacts, and reconciliation of two copies of a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from quayside.functions.text import email_key
from quayside.operators.frames import union_by_name
from quayside.operators.graphs import connected_components
from quayside.operators.joins import lookup_join
from quayside.workspace import materialize


def find_identity_clusters(contacts: DataFrame) -> DataFrame:
    """Cluster contacts by shared email or cellphone, returning each id with its cluster's lowest id and size.

    Each id is linked only to the lowest id with the same value. This gives the same connected components as
    linking all pairs, with one edge per id regardless of how many share a value.
    """
    identifiers = materialize(
        contacts.where("id IS NOT NULL")
        .select(
            "id",
            posexplode(array(email_key(col("email")), "cellphone")).alias(
                "kind", "value"
            ),
        )
        .distinct()
    )
    match_keys = identifiers.where("value IS NOT NULL")
    key_stats = match_keys.groupBy("kind", "value").agg(
        F.min("id").alias("lowest"), count("*").alias("ids")
    )
    edges = lookup_join(match_keys, key_stats.where("ids > 1"), ["kind", "value"])
    components = connected_components(edges.selectExpr("id AS a", "lowest AS b"))

    clusters = components.groupBy("root").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    cluster_assignments = lookup_join(components, clusters, "root").withColumnRenamed(
        "node", "id"
    )
    return (
        identifiers.select("id")
        .distinct()
        .join(cluster_assignments, "id", "left")
        .selectExpr(
            "id",
            "coalesce(cluster_id, id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def reconcile(key: str, **datasets: DataFrame) -> DataFrame:
    """Compare two named copies of a dataset by key.

    Returns a ``<name>_records`` count for each dataset and a ``verdict``: ``ONLY_<NAME>`` if only that
    dataset has the key, SAME if both have the same set of records for it, else DIFFERENT. Uses a union
    rather than a join, so duplicate records can't fan out.
    """
    (left_name, left_df), (right_name, _) = datasets.items()
    combined_df = union_by_name(
        df.withColumn("_copy", lit(name)) for name, df in datasets.items()
    )
    record_counts = combined_df.groupBy(*left_df.columns).agg(
        *[count_if(col("_copy") == name).alias(f"{name}_records") for name in datasets]
    )
    in_left = col(f"{left_name}_records") > 0
    in_right = col(f"{right_name}_records") > 0
    verdict = (
        when(~bool_or(in_right), f"ONLY_{left_name.upper()}")
        .when(~bool_or(in_left), f"ONLY_{right_name.upper()}")
        .when(bool_and(in_left & in_right), "SAME")
        .otherwise("DIFFERENT")
    )
    totals = [F.sum(f"{name}_records").alias(f"{name}_records") for name in datasets]
    return record_counts.groupBy(key).agg(*totals, verdict.alias("verdict"))
