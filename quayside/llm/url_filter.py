"""Classify URLs with allow/block rules, falling back to link-based host reputation. Everything runs in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
)

from quayside.llm.steps import with_lookup, working_steps
from quayside.llm.text import ascii_lower, empty_if_null
from quayside.operators.frames import union_by_name
from quayside.operators.joins import lookup_join
from quayside.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    @property
    def name(self) -> str:
        """The host and path prefix, such as ``example.org/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the threshold for blocking a host."""

    damping: float = 0.85
    #: Convergence threshold: propagation stops when every score changes by less than this in an iteration.
    tolerance: float = 0.01
    #: A host is blocked if distrust exceeds trust by at least this margin. A fully blocked seed has distrust 1.
    block_margin: float = 0.4

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Spreading ends only if 0 <= damping < 1 and tolerance > 0"
            )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_terms: Sequence[str] = (),
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages with ``url`` and ``html``.

    The longest matching rule sets the verdict, with ties going to the first. Unmatched pages fall back to their
    host's verdict. The rules also provide seed scores: a host's initial trust and distrust are the fractions of its
    pages that are allowed and blocked. A host with any of ``blocked_terms`` as a word in its name is fully
    distrusted, and its fallback verdict is always block. :func:`propagate_reputation` propagates both scores over
    the host link graph.

    A URL that is null or lacks ``://`` has an empty host and path, no reputation, and is allowed. Null HTML has no
    links. Duplicate pages each count toward their host's seed scores, but links between hosts are deduplicated.
    """
    url = empty_if_null("url")
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path})
    matched_rule = _longest_matching_rule(rules, col("host"), col("path"))
    labelled_df = parsed_df.withColumns(
        {"rule": matched_rule["name"], "verdict": matched_rule["verdict"]}
    )
    has_blocked_term = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_terms)).cast("array<string>")
    )
    reputation = propagate_reputation(
        extract_host_links(labelled_df),
        _compute_seed_scores(labelled_df, has_blocked_term),
        config,
    )

    def build_verdict_columns(host_scores: Column) -> dict[str, Column]:
        trust, distrust = (
            coalesce(host_scores[name], lit(0.0)) for name in ("trust", "distrust")
        )
        host_verdict = when(
            has_blocked_term | (distrust - trust >= config.block_margin), BLOCK
        ).otherwise(ALLOW)
        return {
            "verdict": coalesce("verdict", host_verdict),
            "trust": trust,
            "distrust": distrust,
        }

    return with_lookup(
        labelled_df, col("host"), reputation, "host", build_verdict_columns
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) host pairs from the anchors in ``html``, excluding same-host links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    anchors = pages.select(
        col("host").alias("source"), explode(targets).alias("target")
    )
    links = anchors.withColumn("target", ascii_lower("target"))
    return links.where("source != target AND source != ''").distinct()


def propagate_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` with personalized PageRank over distinct ``links``.

    Trust propagates forward and distrust backward: a host gains trust when trusted hosts link to it, and distrust
    when it links to distrusted ones. ``seeds`` has the same three columns as the result. Scores solve
    ``x = seed + damping * P'x`` and aren't normalized to sum to 1, so thresholds are independent of graph size.

    Each iteration propagates only the previous iteration's deltas and is materialized to shared storage.
    """
    with working_steps(links.sparkSession) as persist_result:
        seed_deltas = seeds.unpivot(
            "host", ["trust", "distrust"], "kind", "gain"
        ).where("gain > 0")
        deltas = [
            materialize(seed_deltas.withColumn("gain", col("gain").cast("double")))
        ]
        edges = _compute_transition_weights(materialize(links), config.damping)
        while not deltas[-1].where(col("gain") >= config.tolerance).isEmpty():
            by_receiver = lookup_join(edges, deltas[-1], ["kind", "host"]).groupBy(
                "kind", col("receiver").alias("host")
            )
            deltas.append(
                materialize(by_receiver.agg(expr("sum(gain * share) AS gain")))
            )
        totals = [
            F.sum(expr(f"if(kind = '{kind}', gain, 0)")).alias(kind)
            for kind in ("trust", "distrust")
        ]
        return persist_result(union_by_name(deltas).groupBy("host").agg(*totals))


def _compute_transition_weights(links: DataFrame, damping: float) -> DataFrame:
    """Compute the damped edge weight (``share``) from each ``host`` to each ``receiver``, per score ``kind``."""
    forward_edges = links.selectExpr(
        "'trust' AS kind", "source AS host", "target AS receiver"
    )
    edges = forward_edges.union(links.selectExpr("'distrust'", "target", "source"))
    weights = materialize(
        edges.groupBy("kind", "host").agg((damping / count("*")).alias("share"))
    )
    return materialize(lookup_join(edges, weights, ["kind", "host"]))


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<name: string, verdict: string>")
    )


def _compute_seed_scores(labelled_df: DataFrame, has_blocked_term: Column) -> DataFrame:
    allow_rate, block_rate = (
        count_if(col("verdict") == verdict) / count("*") for verdict in (ALLOW, BLOCK)
    )
    by_host = labelled_df.where("host != ''").groupBy("host")
    return by_host.agg(
        when(has_blocked_term, 0.0).otherwise(allow_rate).alias("trust"),
        when(has_blocked_term, 1.0).otherwise(block_rate).alias("distrust"),
    )
