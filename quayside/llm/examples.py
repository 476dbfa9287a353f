"""Select labelled training examples for text classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from quayside.workspace import materialize

#: Maximum number of training labels. The cap keeps them small enough to broadcast, so no text is shuffled.
MAX_EXAMPLES = 200_000

_SAMPLING_BUCKETS = 1 << 40


def get_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text`` and ``label`` for the documents whose ``doc_id`` is labelled 0 or 1 in ``labels``.

    Null ids, other label values and documents with conflicting labels are ignored, and labels are deduplicated.
    If there are more than ``max_examples`` labels, they are sampled deterministically by a hash of the id.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    candidates = valid_labels.where(
        hash_bucket
        < 1.5
        * _SAMPLING_BUCKETS
        * max_examples
        / max(valid_labels.select("doc_id").distinct().count(), 1)
    )
    label_ranges = candidates.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled_labels = materialize(
        label_ranges.where("label = highest")
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
