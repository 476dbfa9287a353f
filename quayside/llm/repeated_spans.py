"""Remove long passages that already appear in an earlier document, using De Bruijn graph compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk along these
edges. A passage shared by documents is a path traversed by multiple walks.

1. An edge's anchor (minimizer) is its short n-gram with the lowest hash. Identical edges have the same anchor, and
   adjacent edges usually do, so documents are split into short walks with one anchor each. Only these are shuffled.
2. An anchor that occurs in only one document has no edges repeated across documents. If all walks of a shared anchor
   are identical, no edges enter or leave them: the walk is already a compacted, nonbranching path.
3. The graph branches at the remaining anchors. Their distinct walks are expanded into edges, joined with each edge's
   coverage and first occurrence, and compacted again into paths along which neither changes.
4. Paths that are contiguous in their source are merged into long spans, and every word of a span is verified
   against the text at its source position before it is removed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quayside.functions.evaluation import let
from quayside.llm.batches import (
    make_batched_udf,
    to_list_array,
    lengths_to_offsets,
    random_odd_numbers,
    concat_ranges,
    split_words,
    to_struct_array,
    window_hashes,
    word_hashes,
)
from quayside.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    shuffle_join,
    join_document_findings,
    working_steps,
)
from quayside.llm.text import (
    SPANS_SCHEMA,
    covered_spans,
    remove_spans,
    split_into_words,
)
from quayside.workspace import materialize

WINDOW_WORDS = 50

_SOURCE_KEY_COLUMNS = ("source_id", "source_hash")
_WALKS_SCHEMA = "array<struct<anchor: bigint, walk: bigint, start: int, n_edges: int>>"


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every run of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input. Each word is removed
    with its trailing whitespace. Adds ``removed_spans`` (1-based ``first`` and ``last`` word) and ``n_removed``.

    Null, empty and short texts are unchanged, as are repeats within a single document. Rows with the same
    id are never deduplicated against each other. A row with a null id is neither modified nor used as a source.
    """
    with working_steps(docs.sparkSession) as persist_result:
        texts = docs.select(*document_key(), "text").dropna(subset="doc_id")
        occurrences = _find_shared_anchor_occurrences(texts, window_words)
        walks = materialize(_deduplicate_walks(occurrences))
        sources = materialize(_get_source_texts(texts, walks))
        paths = materialize(
            _walks_to_paths(walks).unionByName(
                _find_nonbranching_paths(sources, window_words)
            )
        )
        windows = materialize(
            _get_covering_windows(
                _merge_shared_spans(occurrences, paths, window_words), window_words
            )
        )
        candidates = persist_result(
            _attach_source_digests(windows, sources, window_words)
        )

    def build_output_columns(candidate: Column) -> dict[str, Column]:
        def get_verified_starts(words: Column) -> Column:
            verified = F.filter(
                candidate["windows"],
                lambda window: _window_digest(words, window["start"], window_words)
                == window["digest"],
            )
            return array_distinct(verified["start"])

        spans = let(
            let(split_into_words("text"), get_verified_starts),
            lambda starts: covered_spans(starts, window_words),
        )
        return {
            "removed_spans": when(
                candidate.isNull(), array().cast(SPANS_SCHEMA)
            ).otherwise(spans)
        }

    text = col("text")
    spans = col("removed_spans")
    n_removed = expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.last - span.first + 1)"
    )
    cleaned_text = when(size(spans) == 0, text).otherwise(remove_spans(text, spans))
    return join_document_findings(docs, candidates, build_output_columns).withColumns(
        {"text": cleaned_text, "n_removed": n_removed}
    )


def _find_shared_anchor_occurrences(texts: DataFrame, k: int) -> DataFrame:
    """Return each occurrence of a ``walk`` whose anchor is in multiple documents, and whether that anchor ``branches``."""
    with working_steps(texts.sparkSession) as persist_result:
        split_walks_udf = make_batched_udf(
            partial(_split_into_walks, k=k), _WALKS_SCHEMA
        )
        occurrences = materialize(
            texts.select(*DOCUMENT_KEY_COLUMNS, inline(split_walks_udf("text")))
        )
        anchors = occurrences.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("walk") < F.max("walk")).alias("branches"),
        )
        return persist_result(
            shuffle_join(
                occurrences,
                materialize(anchors.where("shared").drop("shared")),
                "anchor",
            ).drop("anchor")
        )


def _deduplicate_walks(occurrences: DataFrame) -> DataFrame:
    """Return each walk's first occurrence and its occurrence count (``coverage``), collapsing all copies into one row."""
    walks = occurrences.groupBy("walk", "n_edges", "branches").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("first"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("coverage"),
    )
    return walks.select("*", "first.*").drop("first")


def _get_source_texts(texts: DataFrame, walks: DataFrame) -> DataFrame:
    """Return the documents in which walks first occur, with their ``text`` and their ``branching`` walks."""
    branching_walk = when(
        col("branches"), struct("walk", "start", "n_edges", "last_id", "coverage")
    )
    source_walks = walks.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_list(branching_walk).alias("branching")
    )
    return texts.join(
        materialize(source_walks).hint("shuffle_hash"), list(DOCUMENT_KEY_COLUMNS)
    )


def _walks_to_paths(walks: DataFrame) -> DataFrame:
    """Convert nonbranching walks to paths: edges ``first`` to ``last`` of a ``walk`` starting at ``origin`` in the source."""
    paths = walks.where("NOT branches").selectExpr(
        "walk", *DOCUMENT_KEY_COLUMNS, "start", "0", "n_edges - 1"
    )
    return paths.toDF("walk", *_SOURCE_KEY_COLUMNS, "origin", "first", "last")


def _find_nonbranching_paths(sources: DataFrame, k: int) -> DataFrame:
    """Return the repeated, nonbranching paths within the walks of branching anchors."""
    hash_edges_udf = make_batched_udf(
        partial(_hash_walk_edges, k=k), "array<array<bigint>>"
    )
    sources_with_edges = sources.where(size("branching") > 0).withColumn(
        "edges", hash_edges_udf("text", "branching")
    )
    walks = materialize(
        sources_with_edges.select(
            *DOCUMENT_KEY_COLUMNS, inline(arrays_zip("branching", "edges"))
        )
    )
    walk_edges = walks.select(
        *DOCUMENT_KEY_COLUMNS, "branching.*", posexplode("edges").alias("step", "edge")
    )

    edge_position = struct(
        *DOCUMENT_KEY_COLUMNS, (col("start") + col("step")).alias("start")
    )
    edge_stats = walk_edges.groupBy("edge").agg(
        F.min(edge_position).alias("first"),
        F.max("last_id").alias("last_id"),
        F.sum("coverage").alias("coverage"),
    )
    repeated_edges = edge_stats.where("first.doc_id < last_id").select(
        "edge", "first.*", "coverage"
    )
    edge_sources = materialize(
        repeated_edges.toDF("edge", *_SOURCE_KEY_COLUMNS, "source_start", "coverage")
    )

    matched_edges = shuffle_join(
        walk_edges.select("walk", "step", "edge"), edge_sources, "edge"
    )
    by_path = matched_edges.groupBy(
        "walk", *_SOURCE_KEY_COLUMNS, expr("source_start - step AS origin"), "coverage"
    )
    return by_path.agg(F.min("step").alias("first"), F.max("step").alias("last")).drop(
        "coverage"
    )


def _merge_shared_spans(occurrences: DataFrame, paths: DataFrame, k: int) -> DataFrame:
    """Return the maximal spans each document shares with an earlier source, where they are offset by ``shift`` words.

    ``first`` and ``last`` are the start positions of the span's first and last edges in the source.
    """
    matched_paths = shuffle_join(occurrences, paths, "walk").where("source_id < doc_id")
    segments = matched_paths.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        *_SOURCE_KEY_COLUMNS,
        "origin - start AS shift",
        "origin + first AS first",
        "origin + last AS last",
    )
    alignment_keys = [*DOCUMENT_KEY_COLUMNS, *_SOURCE_KEY_COLUMNS, "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("first", "last")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = segments.distinct().withColumn(
        "gap", col("first") > prev_max_last + k
    )
    by_span = with_gap_flag.withColumn(
        "span", count_if("gap").over(window_spec)
    ).groupBy(*alignment_keys, "span")
    return by_span.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _get_covering_windows(spans: DataFrame, k: int) -> DataFrame:
    """Cover each span with its first and last windows, plus those starting at multiples of k in the source.

    This requires at most one window lookup per source word, however many documents copy parts of the source.
    """
    aligned_starts = expr(
        f"transform(sequence(first - first % {k}, last, {k}), at -> greatest(at, first))"
    )
    windows = spans.withColumn(
        "source_start", explode(array_union(aligned_starts, array("last")))
    )
    return windows.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "source_start - shift AS start",
        *_SOURCE_KEY_COLUMNS,
        "source_start",
    )


def _attach_source_digests(windows: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """Return the candidate ``windows`` for each document, each with the digest of the words at its source position."""
    source_starts = (
        windows.groupBy(*_SOURCE_KEY_COLUMNS)
        .agg(collect_set("source_start"))
        .toDF(*DOCUMENT_KEY_COLUMNS, "starts")
    )
    digest_structs = let(
        split_into_words("text"),
        lambda words: transform(
            "starts", lambda start: struct(start, _window_digest(words, start, k))
        ),
    )
    digests = sources.dropDuplicates(list(DOCUMENT_KEY_COLUMNS)).join(
        source_starts.hint("shuffle_hash"), list(DOCUMENT_KEY_COLUMNS)
    )
    digests = materialize(
        digests.select(*DOCUMENT_KEY_COLUMNS, inline(digest_structs)).toDF(
            *_SOURCE_KEY_COLUMNS, "source_start", "digest"
        )
    )
    by_document = shuffle_join(
        windows, digests, [*_SOURCE_KEY_COLUMNS, "source_start"]
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    return by_document.agg(
        sort_array(collect_set(struct("start", "digest"))).alias("windows")
    )


def _window_digest(words: Column, start: Column, k: int) -> Column:
    return md5(concat_ws(" ", F.slice(words, start, k)))


def _split_into_walks(texts: pa.Array, k: int) -> pa.ListArray:
    """Split each text into runs of consecutive edges that share the same anchor occurrence."""
    words = split_words(texts)
    hashes = word_hashes(words)
    anchor_length = max(k // 3, 1)
    ngram_hashes = window_hashes(hashes, anchor_length)
    edge_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - k + 1, 0)
    )
    anchor_positions = _sliding_argmin(ngram_hashes, k - anchor_length + 1)[edge_starts]

    first_edge_indices = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    starts = edge_starts[first_edge_indices]
    n_edges = np.diff(first_edge_indices, append=len(edge_starts))
    # A walk has at most k edges, so its first and last edges cover all its words.
    word_indices = np.stack([starts, starts + n_edges - 1], axis=1)[
        :, :, None
    ] + np.arange(k)
    walk_hashes = (
        hashes[word_indices].reshape(-1, 2 * k) @ random_odd_numbers(2 * k, "walk")
        + n_edges
    )

    offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(offsets)) + 1
    anchors = ngram_hashes[anchor_positions[first_edge_indices]]
    return to_list_array(
        offsets,
        to_struct_array(
            anchor=anchors,
            walk=walk_hashes,
            start=relative_starts.astype("i4"),
            n_edges=n_edges.astype("i4"),
        ),
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values, comparing the upper 32 bits."""
    index_mask = (1 << 32) - 1
    minima = values & ~index_mask | np.arange(len(values))
    covered_width = 1
    while step := min(covered_width, width - covered_width):
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return minima & index_mask


def _hash_walk_edges(texts: pa.Array, walks: pa.ListArray, k: int) -> pa.ListArray:
    """Return the edge hashes for each walk of each text."""
    words = split_words(texts)
    n_walks = walks.value_lengths().to_numpy()
    starts, n_edges = (
        walks.flatten().field(name).to_numpy() for name in ("start", "n_edges")
    )
    edge_starts = concat_ranges(
        np.repeat(words.offsets[:-1], n_walks) + starts - 1, n_edges
    )
    return to_list_array(
        lengths_to_offsets(n_walks),
        to_list_array(
            lengths_to_offsets(n_edges),
            window_hashes(word_hashes(words), k)[edge_starts],
        ),
    )
