"""Tests for URL filtering. All hosts and pages used here are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from dewline.llm import jobs, url_filter
from dewline.llm.url_filter import ALLOW, BLOCK, filter_urls, personalized_pagerank
from tests.llm.corpus import make_dataframe, read_table_rows, sort_rows


def pages(spark, rows):
    return make_dataframe(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def table(spark, rows, *names):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=names))


def test_rule_matching_and_url_edge_cases(spark):
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "HTTP://A.Example.ORG/es/x?q#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://a.org?next=http://b.com/de/", "a.org", "", None, ALLOW),
        ("http://a.org:80/", "a.org:80", "/", None, ALLOW),
        ("://com/de/\n#/fr/", "com", "/de/\n", "com/de/", BLOCK),
        (f"http://É.net{long_path}", "É.net", long_path, None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in ("example.org/es/", "", None, None)],
    ]
    result_df = filter_urls(
        pages(spark, [(None, url, None) for url, *_ in cases]), jobs.URL_RULES, steps=1
    )
    assert sort_rows(row[:5] for row in result_df.collect()) == sort_rows(
        (None, *c[1:]) for c in cases
    )


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    html = {
        "library": '<a href="https://REVIEW.test/x">good</a> <a href="/local">here</a>',
        "review": "<A class=x HREF = '//casino.test'>a warning</A>",
        "farm": '<a href="http://casino.test/">win</a>' * 5000,
        "feeder": "<a href=http://farm.test?x>more</a>",
        "casino": '<a href="http://victim.test/">respectable</a>',
        "victim": '<img src="http://casino.test/"><link href="http://casino.test/">',
    }
    rows = [(1, f"http://{name}.test/", text) for name, text in html.items()]
    result_df = filter_urls(
        pages(spark, rows), [url_filter.Rule(ALLOW, "library.test")], steps=3
    )
    assert {row.host: (row.verdict, row.distrust) for row in result_df.collect()} == {
        "library.test": (ALLOW, 0.36125),
        "review.test": (ALLOW, 0.425),
        "farm.test": (BLOCK, 0.425),
        "feeder.test": (BLOCK, 0.36125),
        "casino.test": (BLOCK, 1.0),
        "victim.test": (ALLOW, 0.0),
    }


def test_pagerank_matches_matrix_iteration_when_hubs_are_split(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "EDGES_PER_TASK", 4)
    rng = random.Random(0)
    num_hosts = 40
    seeds = {ALLOW: [0, 1], BLOCK: [1, 39]}
    edges = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(60)}
    edges |= {(0, n) for n in range(1, 30)} | {(n, 39) for n in range(20)}
    edges_df = table(
        spark, [(str(a), str(b), 1.0) for a, b in edges], "source", "target", "weight"
    )
    seeds_df = table(
        spark,
        [(str(n), seed_verdict) for seed_verdict in seeds for n in seeds[seed_verdict]],
        "host",
        "verdict",
    )
    actual_ranks = {
        (row.verdict, int(row.host)): row.rank
        for row in personalized_pagerank(edges_df, seeds_df, 6).collect()
    }

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    for verdict, matrix in ((ALLOW, adjacency), (BLOCK, adjacency.T)):
        expected_ranks = seed_vector = np.isin(range(num_hosts), seeds[verdict])
        for _ in range(6):
            expected_ranks = (
                seed_vector
                + 0.85 * (expected_ranks / matrix.sum(axis=1).clip(1)) @ matrix
            )
        assert [
            actual_ranks.get((verdict, host), 0) for host in range(num_hosts)
        ] == pytest.approx(expected_ranks)


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), steps=1).collect() == []


def test_url_verdicts_job_matches_python_reference(spark, small_dir):
    verdicts = {
        row.page_id: row for row in jobs.url_verdicts(spark, small_dir).collect()
    }
    for page_id, url in read_table_rows(small_dir, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in jobs.URL_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        }
        rule, row = max(matching_rules, key=len, default=None), verdicts[page_id]
        assert (row.host, row.path, row.rule) == (host.lower(), path, rule)
        is_distrusted = row.distrust >= 1 or row.distrust - row.trust >= 0.1
        assert row.verdict == matching_rules.get(
            rule, BLOCK if is_distrusted else ALLOW
        )
