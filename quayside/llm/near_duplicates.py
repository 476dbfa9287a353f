"""Cluster near-duplicates using min-max hash LSH, without enumerating all pairs in a bucket.

1. Documents with identical shingle sets are linked immediately, and only one representative is processed further.
2. Each text that shares a bucket is compared with at most two bucket centres. This links nearly all members of a
   cluster of any size, at a cost linear in that size.
3. Some buckets still span multiple connected components. For their texts, an exact prefix filter generates the few
   cross-component pairs that could reach the threshold. These are also compared, so no match within a bucket is missed.

Every edge is verified against the full shingle sets. In intermediate tables, ``text_hash`` identifies a distinct set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from quayside.llm.batches import make_batched_udf
from quayside.llm.minmax_hash import SKETCH_SCHEMA, MinMaxHash
from quayside.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    shuffle_join,
    join_document_findings,
    working_steps,
)
from quayside.operators.graphs import connected_components
from quayside.workspace import materialize

CENTRES_TRIED = 2


def find_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` (whether the row has that id).

    The similarity threshold is inclusive. A text that is null or has no words has no shingles and no
    matches. Rows with the same id are one document, linked to the matches of all its texts. A row with a
    null id has no matches and no component, and is kept.
    """

    def build_output_columns(found: Column) -> dict[str, Column]:
        component_id = found["component_id"]
        return {
            "n_shingles": found["n_shingles"],
            "component_id": component_id,
            "kept": _is_representative(found),
        }

    return join_document_findings(
        docs, _assign_components(docs, hashing), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, unmodified and deduplicated by id and text."""
    return join_document_findings(
        docs, _assign_components(docs, hashing), where=_is_representative, once=True
    )


def _is_representative(found: Column) -> Column:
    return found["doc_id"].eqNullSafe(found["component_id"])


def _assign_components(docs: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Compute ``n_shingles`` and ``component_id`` for each document."""
    with working_steps(docs.sparkSession) as persist_result:
        texts = docs.select(*document_key(), "text")
        sketch_structs = texts.select(
            *DOCUMENT_KEY_COLUMNS,
            make_batched_udf(hashing.sketch, SKETCH_SCHEMA)("text").alias("sketch"),
        )
        sketches = materialize(sketch_structs.select(*DOCUMENT_KEY_COLUMNS, "sketch.*"))
        distinct_sets, duplicate_edges = _deduplicate_shingle_sets(
            sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        )
        candidates = _find_candidate_sets(distinct_sets, texts)

        components = connected_components(
            duplicate_edges.union(
                _confirmed(_pair_with_bucket_centres(candidates), candidates, hashing)
            )
        )
        pairs = _find_cross_component_pairs(
            _find_unresolved_sets(candidates, components), hashing
        )
        cross_component_edges = materialize(_confirmed(pairs, candidates, hashing))
        if not cross_component_edges.isEmpty():
            components = connected_components(cross_component_edges.union(components))

        min_ids = components.groupBy("root").agg(F.min("node").alias("smallest"))
        component_ids = shuffle_join(components, min_ids, "root").selectExpr(
            "node AS doc_id", "smallest"
        )
        assignments = shuffle_join(
            sketches.select(*DOCUMENT_KEY_COLUMNS, "n_shingles").distinct(),
            component_ids,
            "doc_id",
            "left",
            sketches,
        )
        return persist_result(
            assignments.selectExpr(
                *DOCUMENT_KEY_COLUMNS,
                "n_shingles",
                "coalesce(smallest, doc_id) AS component_id",
            )
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first document for each distinct shingle set, and the edges linking its duplicates to it."""
    representatives = sketches.groupBy("fingerprint").agg(
        F.min(struct(*DOCUMENT_KEY_COLUMNS, "n_shingles", "buckets")).alias("first")
    )
    distinct_sets = materialize(representatives.select("fingerprint", "first.*"))
    duplicates = shuffle_join(
        sketches,
        distinct_sets.selectExpr("fingerprint", "doc_id AS first_id"),
        "fingerprint",
    )
    return distinct_sets, duplicates.selectExpr("doc_id AS a", "first_id AS b")


def _find_candidate_sets(distinct_sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return sets that share a bucket, with their ``text``, shared ``buckets`` and ``centrality`` (total bucket size)."""
    bucket_members = _explode_buckets(
        distinct_sets, *DOCUMENT_KEY_COLUMNS, "n_shingles"
    )
    bucket_sizes = bucket_members.groupBy("bucket").count().where("count > 1")
    candidates = shuffle_join(bucket_members, bucket_sizes, "bucket").groupBy(
        *DOCUMENT_KEY_COLUMNS, "n_shingles"
    )
    candidates = candidates.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return materialize(
        texts.join(
            candidates.hint("shuffle_hash"), list(DOCUMENT_KEY_COLUMNS)
        ).dropDuplicates(["text_hash"])
    )


def _explode_buckets(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, explode("buckets").alias("bucket"))


def _pair_with_bucket_centres(suspects: DataFrame) -> DataFrame:
    """Pair each set with its most frequent bucket centres. The original of many near-duplicates is their centre."""
    bucket_members = _explode_buckets(suspects, "text_hash", "centrality")
    centres = bucket_members.groupBy("bucket").agg(
        F.max(struct("centrality", "text_hash")).alias("centre")
    )
    centre_pairs = shuffle_join(bucket_members, centres, "bucket").where(
        "text_hash != centre.text_hash"
    )
    pair_counts = (
        centre_pairs.repartition("text_hash").groupBy("text_hash", "centre").count()
    )
    centre_rank = row_number().over(
        Window.partitionBy("text_hash").orderBy(desc("count"), desc("centre"))
    )
    top_pairs = pair_counts.withColumn("preference", centre_rank).where(
        col("preference") <= CENTRES_TRIED
    )
    return top_pairs.selectExpr("text_hash AS one", "centre.text_hash AS other")


def _confirmed(pairs: DataFrame, suspects: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Return document ids ``a`` and ``b`` for the set pairs (``one``, ``other``) that meet the similarity threshold."""
    pairs = materialize(pairs)
    texts = suspects.select("text_hash", "doc_id", "text")
    with_left_text = shuffle_join(pairs, texts.toDF("one", "a", "a_text"), "one")
    with_both_texts = shuffle_join(
        with_left_text, texts.toDF("other", "b", "b_text"), "other", keys_like=pairs
    )
    return with_both_texts.where(
        make_batched_udf(hashing.similar, "boolean")("a_text", "b_text")
    ).select("a", "b")


def _find_unresolved_sets(suspects: DataFrame, components: DataFrame) -> DataFrame:
    """Return the sets that share a bucket with another ``component``."""
    with_roots = shuffle_join(
        suspects, components.toDF("doc_id", "root"), "doc_id", "left"
    )
    assignments = materialize(
        with_roots.selectExpr(
            "text_hash", "buckets", "coalesce(root, doc_id) AS component"
        )
    )
    bucket_members = _explode_buckets(assignments, "text_hash", "component")
    cross_component_buckets = _find_cross_component_keys(bucket_members, "bucket")
    unresolved_sets = (
        shuffle_join(bucket_members, cross_component_buckets, "bucket", "left_semi")
        .select("text_hash", "component")
        .distinct()
    )
    return suspects.join(unresolved_sets.hint("shuffle_hash"), "text_hash")


def _find_cross_component_keys(members: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` value that occurs in multiple components, with its ``frequency``."""
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    return (
        members.groupBy(key)
        .agg(count("*").alias("frequency"), spans_components)
        .where("mixed")
        .drop("mixed")
    )


def _find_cross_component_pairs(
    unresolved_sets: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Return all pairs of sets in different components that could meet the similarity threshold.

    Such sets join on their rarest common shingle, where each set's size is within the other's upper bound
    (``room``). Members of a shingle's largest component are never joined with each other.
    """
    prefixes = materialize(_get_prefix_shingles(unresolved_sets, hashing))
    can_be_smaller = col("room") >= col("n_shingles")
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("members"),
        F.min(when(can_be_smaller, col("n_shingles"))).alias("smallest"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        max_by("component", "members").alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    candidate_prefixes = materialize(
        shuffle_join(prefixes, shingle_stats.dropna(), "shingle").where(
            "room >= smallest"
        )
    )

    in_largest_component = col("component") == col("largest")
    larger_sets = candidate_prefixes.withColumn("for_insiders", in_largest_component)
    join_flags = when(in_largest_component, lit([False])).otherwise(lit([False, True]))
    smaller_sets = candidate_prefixes.where(can_be_smaller).withColumn(
        "for_insiders", explode(join_flags)
    )
    pair_filter = "a.component != b.component AND b.n_shingles <= least(a.n_shingles, a.room) AND a.n_shingles <= b.room"
    pairs = (
        larger_sets.alias("a")
        .join(smaller_sets.alias("b").hint("merge"), ["shingle", "for_insiders"])
        .where(pair_filter)
    )
    hash_columns = "a.text_hash", "b.text_hash"
    return pairs.select(
        least(*hash_columns).alias("one"), greatest(*hash_columns).alias("other")
    ).distinct()


def _get_prefix_shingles(unresolved_sets: DataFrame, hashing: MinMaxHash) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match in another component.

    The overlap is then limited to that shingle and the more frequent ones, which gives an upper bound (``room``)
    on the size of a matching set. A text with too many unshared shingles has an empty prefix.
    """
    shingles = make_batched_udf(hashing.shingle_lists, "array<bigint>")("text").alias(
        "shingles"
    )
    shingle_sets = materialize(
        unresolved_sets.select("text_hash", "component", "n_shingles", shingles)
    )
    exploded_shingles = shingle_sets.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    shared_shingles = shuffle_join(
        exploded_shingles,
        _find_cross_component_keys(exploded_shingles, "shingle"),
        "shingle",
    )

    set_size = col("n_shingles")
    threshold_percent = hashing.similarity_percent
    max_overlap = row_number().over(
        Window.partitionBy("text_hash").orderBy(desc("frequency"), "shingle")
    )
    max_match_size = (
        floor(
            max_overlap.cast("bigint") * (100 + threshold_percent) / threshold_percent
        )
        - set_size
    )
    return (
        shared_shingles.withColumn("room", max_match_size)
        .where(100 * col("room") >= threshold_percent * set_size)
        .drop("frequency")
    )
