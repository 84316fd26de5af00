"""Tests for URL rules against hand-written cases and trust propagation against a linear solver. All data is synthetic."""

from __future__ import annotations

import random
import re
from urllib.parse import urlsplit

import numpy as np
import pytest

from loginrisk.llm import jobs
from loginrisk.llm.__main__ import main
from loginrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    UrlRule,
    classify_pages,
    propagate_trust,
)
from tests.llm.corpus import query_corpus, with_clashing_columns
from tests.support import assert_same_rows, get_final_plan, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://Blog.EXAMPLE.net/en/a?x=/b#c",
            "blog.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/a", "example.net", "/EN/a", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://net/", "net", "/", "net/", BLOCK),
        ("http://nopath.net?q=/", "nopath.net", "", None, ALLOW),
        (
            "http://a.example.com/de/x#://b.org/fr/",
            "a.example.com",
            "/de/x",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        ("://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", ALLOW),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [(None, url, html) for url, *_ in cases for html in (None, "<a " * 50_000)]
    pages = with_clashing_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "host", "verdict", "linked"
    )
    classified_df = classify_pages(pages, jobs.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(classified_df, [tuple(expected) for _, *expected in cases] * 2)


def test_host_linking_to_blocked_host_is_blocked_unless_linked_from_trusted_host(spark):
    html_by_host = {
        "spam.test": "<a href='http://victim.test/'>",
        "doorway.test": '<A class="x" HREF="HTTP://Spam.test/buy">',
        "second.test": "<a href=//doorway.test>",
        "good.test": '<a href="https://watchdog.test">',
        "watchdog.test": '<a href="https://spam.test"> <a href="/about"> <a data-href="http://listed.test">',
        "victim.test": "",
        "fan.test": '<a href="http://listed.test/">',
    }
    pages = spark.createDataFrame(
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
        PAGE_SCHEMA,
    )
    rules = [
        UrlRule(BLOCK, "spam.test"),
        UrlRule(ALLOW, "spam.test"),
        UrlRule(ALLOW, "good.test"),
    ]
    blocklist_df = spark.createDataFrame(
        [("LISTED.test", BLOCK), (None, BLOCK)], "host string, verdict string"
    )
    by_host = {
        row.host: row
        for row in classify_pages(pages, rules, listed=blocklist_df).collect()
    }
    assert {host for host, row in by_host.items() if row.verdict == BLOCK} == {
        "spam.test",
        "doorway.test",
        "fan.test",
    }
    assert by_host["second.test"].distrust == pytest.approx(0.85 * 0.85 / 2)
    assert (
        by_host["watchdog.test"].trust,
        by_host["watchdog.test"].distrust,
    ) == pytest.approx((0.85, 0.85 / 2))
    assert by_host["victim.test"].distrust == 0


def test_extracts_link_after_malformed_tag_with_long_whitespace_run(spark):
    html = "<a href=" + " " * 1_000_000 + "> <a href = ' http://spam.test/'>"
    pages = spark.createDataFrame(
        [(1, "http://doorway.test/", html), (2, "http://spam.test/", None)], PAGE_SCHEMA
    )
    assert collect_rows(
        classify_pages(pages, [UrlRule(BLOCK, "spam.test")]).select("verdict")
    ) == [(BLOCK,), (BLOCK,)]


def test_scores_match_pagerank_solution_on_skewed_graph(spark, hot_keys):
    rng, num_hosts = random.Random(5), 60
    edges = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(100)
    } | {(i, 0) for i in range(1, 50)}
    seeds = [("1", ALLOW, 1.0), ("2", ALLOW, 0.5), ("0", BLOCK, 1.0)]
    scores = propagate_trust(
        spark.createDataFrame(
            [(str(a), str(b)) for a, b in edges], "source string, target string"
        ),
        spark.createDataFrame(seeds, "host string, verdict string, score double"),
        PropagationSettings(damping=0.4, tolerance=1e-4),
    ).collect()
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for column, verdict, matrix in (
        ("trust", ALLOW, adjacency),
        ("distrust", BLOCK, adjacency.T),
    ):
        seed_scores = np.zeros(num_hosts)
        actual = np.zeros(num_hosts)
        for host, _, score in (seed for seed in seeds if seed[1] == verdict):
            seed_scores[int(host)] = score
        for row in scores:
            actual[int(row.host)] = row[column]
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        assert actual == pytest.approx(
            np.linalg.solve(np.eye(num_hosts) - 0.4 * transitions.T, seed_scores),
            abs=2e-4,
        )


def test_job_runs_from_cli_without_python_udfs(spark, small_data, tmp_path):
    assert not re.search(
        "Python|Arrow|Pandas", get_final_plan(jobs.url_verdicts(spark, small_data))
    )
    main(["url_verdicts", small_data, "--output", f"{tmp_path}/verdicts"])
    urls = query_corpus(small_data, "SELECT page_id, url FROM pages")
    expected = [
        (page_id, urlsplit(url).netloc.lower(), urlsplit(url).path)
        for page_id, url in urls
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/verdicts").select("page_id", "host", "path"),
        expected,
    )


def test_empty_pages_and_empty_rules(spark):
    assert (
        collect_rows(
            classify_pages(spark.createDataFrame([], PAGE_SCHEMA), jobs.URL_RULES)
        )
        == []
    )
    classified_df = classify_pages(
        spark.createDataFrame([(1, "http://a.test/", None)], PAGE_SCHEMA), []
    )
    assert collect_rows(classified_df) == [(1, "a.test", "/", None, ALLOW, 0.0, 0.0)]


def test_uncrawled_blocked_host_propagates_distrust(spark):
    rows = [
        (1, "https://farm.example/", '<a href="https://WWW.blocked.example/offer">'),
        (2, "https://reader.example/", '<a href="https://partly.example/">'),
        (
            3,
            "https://scholar.example/",
            '<a href="https://library.blocked.example/papers/">',
        ),
        (4, "https://library.blocked.example/papers/1", None),
    ]
    rules = [
        UrlRule(BLOCK, "blocked.example"),
        UrlRule(BLOCK, "partly.example", "/ads/"),
    ]
    rules.append(UrlRule(ALLOW, "library.blocked.example", "/papers/"))
    classified_df = classify_pages(spark.createDataFrame(rows, PAGE_SCHEMA), rules)
    expected = [(1, BLOCK, 0.85), (2, ALLOW, 0.0), (3, ALLOW, 0.0), (4, ALLOW, 0.0)]
    assert (
        sorted(collect_rows(classified_df.select("page_id", "verdict", "distrust")))
        == expected
    )
