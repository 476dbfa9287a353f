"""Tests for URL rules, link extraction and reputation propagation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quayside.llm.jobs import URL_RULES
from quayside.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    filter_urls,
    extract_host_links,
    propagate_reputation,
)
from tests.llm.corpus import collect_by_doc_id
from tests.support import make_df, collect_sorted_rows


def make_pages_df(spark, pages):
    return make_df(
        spark,
        "doc_id bigint, url string, html string",
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
        "http://example.com/de/x?to=http://example.net/": (
            "example.com",
            "/de/x",
            "example.com/de/",
        ),
        "http://example.org/fr/\n": ("example.org", "/fr/\n", "org/fr/"),
        "http://É.example.org?/fr/": ("É.example.org", "", None),
        "http://example.net": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "example.net/": ("", "", None),
        None: ("", "", None),
    }
    verdicts_df = filter_urls(
        make_pages_df(spark, [(url, None) for url in cases]), URL_RULES
    )
    assert collect_by_doc_id(verdicts_df, "host", "path", "rule") == list(
        cases.values()
    )
    # No rule matches example.net without a path, but half of that host's pages are blocked.
    assert collect_by_doc_id(verdicts_df, "verdict") == [
        ALLOW,
        BLOCK,
        BLOCK,
        BLOCK,
        ALLOW,
        ALLOW,
        BLOCK,
        ALLOW,
        ALLOW,
        ALLOW,
    ]


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<a href="/own"> <A class=x HREF = 'HTTPS://B.example/x'> <a href=//c.example> <a href="http://a.example/">
        <link href="http://d.example"> <a data-href="http://e.example"> <a href="mailto:x@f.example">"""
    pages_df = make_df(
        spark,
        "host string, html string",
        [("a.example", html * 2000), ("g.example", None), ("", html)],
    )
    assert collect_sorted_rows(extract_host_links(pages_df)) == [
        ("a.example", "b.example"),
        ("a.example", "c.example"),
    ]


def test_blocks_hosts_linking_to_blocked_hosts_unless_linked_from_trusted_hosts(spark):
    links = {
        "bad": ["victim"],
        "feeder": ["bad"],
        "feeders-feeder": ["feeder"],
        "victim": [],
        "best-casino": [],
        "reporter": ["best-casino"],
        "good": ["reporter"],
        "occasinos": [],
    }
    pages = [
        (
            f"http://{host}.example/",
            "".join(f'<a href="http://{target}.example/">' for target in targets),
        )
        for host, targets in links.items()
    ]
    rules = [UrlRule(BLOCK, "bad.example"), UrlRule(ALLOW, "good.example")]
    verdicts = collect_by_doc_id(
        filter_urls(make_pages_df(spark, pages), rules, ["casino"]), "verdict"
    )
    assert [host for host, verdict in zip(links, verdicts) if verdict == BLOCK] == [
        "bad",
        "feeder",
        "feeders-feeder",
        "best-casino",
    ]


def test_reputation_matches_exact_pagerank_solution(spark):
    rng, num_hosts = random.Random(1), 30
    links = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    seeds = np.zeros((2, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    seeds[0, [1, 2]], seeds[1, [0, 3]] = (1, 0.5), (1, 0.25)

    def solve_pagerank(adjacency: np.ndarray, seed: np.ndarray) -> np.ndarray:
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        return np.linalg.solve(np.eye(num_hosts) - 0.5 * transition_matrix.T, seed)

    reputation_df = propagate_reputation(
        make_df(spark, "source bigint, target bigint", links),
        make_df(
            spark,
            "host bigint, trust double, distrust double",
            zip(range(num_hosts), *seeds.tolist()),
        ),
        PropagationConfig(damping=0.5, tolerance=1e-4),
    )
    actual = np.zeros((2, num_hosts))
    for host, *scores in collect_sorted_rows(reputation_df):
        actual[:, host] = scores
    assert actual == pytest.approx(
        np.array(
            [solve_pagerank(adjacency, seeds[0]), solve_pagerank(adjacency.T, seeds[1])]
        ),
        abs=3e-4,
    )


def test_rejects_invalid_verdict_and_damping():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "example.org")
    with pytest.raises(ValueError, match="damping"):
        PropagationConfig(damping=1)
