"""Connected components and shortest paths. Each iteration is materialized to the shared directory."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, xxhash64

from quayside.operators.frames import union_by_name
from quayside.operators.joins import lookup_join, join_many_to_many, prefilter_by_keys
from quayside.sizes import with_size_statistics
from quayside.workspace import materialize

EDGES_PER_CHUNK = 1_000_000
JOINED_ROWS_PER_KNOWN_PAIR = 8


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each connected ``node`` and its ``root``, given undirected edges between bigint nodes ``a`` and ``b``.

    The root is an arbitrary node of the component, shared by all its members. The graph is contracted
    until the remaining edges fit in one chunk. Each iteration merges every node into the node with the lowest
    random priority reachable within any chunk. That covers at least its neighbours, so the number of
    iterations is logarithmic in a chain's length. A high-degree node's edges are spread across all chunks.
    """
    levels = []
    edges = materialize(_canonicalize_edges(edges))
    while num_edges := edges.count():
        priorities = [
            xxhash64(lit(len(levels)), endpoint).alias(f"{endpoint}_priority")
            for endpoint in "ab"
        ]
        coalesced_edges = edges.coalesce(math.ceil(num_edges / edges_per_chunk)).select(
            "a", "b", *priorities
        )
        candidate_roots = coalesced_edges.mapInArrow(
            lambda batches: map(
                _contract_edges, _iter_edge_chunks(batches, edges_per_chunk)
            ),
            "node bigint, root bigint, priority bigint",
        )
        if num_edges <= edges_per_chunk:
            levels.append(materialize(candidate_roots.drop("priority")))
            break
        roots = materialize(
            candidate_roots.groupBy("node").agg(
                min_by("root", "priority").alias("root")
            )
        )
        levels.append(roots)
        edges = materialize(
            _canonicalize_edges(
                _replace_with_roots(
                    _replace_with_roots(edges, "a", roots), "b", roots, keys_like=edges
                )
            )
        )
    if not levels:
        return edges.toDF("node", "root")
    resolved = levels.pop()
    for roots in reversed(levels):
        resolved = materialize(
            _replace_with_roots(roots, "root", resolved).select("node", "root")
        )
    return resolved


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = lookup_join(df, roots.toDF(column, "_new"), column, "left", keys_like)
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _iter_edge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield a task's edges as Arrow tables of about ``chunk_size`` rows to bound memory usage."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            if sum(batch_slice.num_rows for batch_slice in buffer) >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_edges(chunk: pa.Table) -> pa.RecordBatch:
    """Map each node to a candidate root: the lowest-priority node reachable using only the chunk's edges."""
    a, b, a_priority, b_priority = (column.to_numpy() for column in chunk.columns)
    # The hash is one-to-one on 64-bit values, so a priority identifies its node.
    endpoint_priorities = np.concatenate([a_priority, b_priority])
    priorities, first_indices, endpoint_indices = np.unique(
        endpoint_priorities, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_indices]
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch(
        {"node": nodes, "root": nodes[root], "priority": priorities[root]}
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target`` in a directed graph.

    Each iteration extends the longest known paths with known paths. On chains this doubles the search depth.
    Around high-degree nodes, where it would produce many duplicate pairs, it falls back to single edges.
    """
    levels = [
        materialize(
            edges.where("source != target")
            .select("source", "target", lit(1).alias("hops"))
            .distinct()
        )
    ]
    depth, pair_cols = 1, ["source", "target"]
    while True:
        known_paths = union_by_name(levels)
        frontier = (
            levels[-1].where(col("hops") == depth).selectExpr("source", "target AS via")
        )
        extensions = known_paths.withColumnRenamed("source", "via")
        stride = _choose_stride(frontier, extensions)
        if not stride:
            return known_paths
        extended = join_many_to_many(
            frontier, extensions.where(col("hops") <= stride), "via"
        ).where("source != target")
        candidates = with_size_statistics(
            extended.groupBy(*pair_cols).agg((F.min("hops") + depth).alias("hops"))
        )
        levels.append(
            materialize(
                candidates.join(
                    prefilter_by_keys(known_paths, candidates.select(*pair_cols)),
                    pair_cols,
                    "left_anti",
                )
            )
        )
        depth += stride


def _choose_stride(frontier: DataFrame, extensions: DataFrame) -> int:
    """Return how many hops to add at once, based on the exact join cardinality, or 0 if no path can be extended."""
    incoming_counts = frontier.groupBy("via").agg(count("*").alias("arriving"))
    outgoing_counts = extensions.groupBy("via", "hops").agg(count("*").alias("leaving"))
    by_hops = outgoing_counts.join(incoming_counts, "via", "left").groupBy("hops")
    hop_stats = sorted(
        by_hops.agg(
            F.sum("leaving"), expr("sum(leaving * coalesce(arriving, 0))")
        ).collect()
    )
    cumulative_join_sizes = list(accumulate(join_size for _, _, join_size in hop_stats))
    if not any(cumulative_join_sizes):
        return 0
    max_join_size = JOINED_ROWS_PER_KNOWN_PAIR * sum(
        num_pairs for _, num_pairs, _ in hop_stats
    )
    return max(
        1, sum(join_size <= max_join_size for join_size in cumulative_join_sizes)
    )
