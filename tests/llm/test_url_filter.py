"""Tests for URL rules and trust propagation. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from changeflow.llm import queries
from changeflow.llm.recipe import URL_RULES
from changeflow.llm.url_filter import (
    PropagationConfig,
    build_domain_links,
    filter_urls,
    extract_hyperlinks,
    rank_hosts,
)
from tests.llm.corpus import load_fixture_rows, records, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, make_df, collect_rows

EDGES = "source string, target string"
SEEDS = "host string, verdict string"
RANKED_HOSTS_SCHEMA = "host string, trust double, distrust double, verdict string"


def _power_iteration(num_nodes, edges, seeds, steps):
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target in edges:
        adjacency[target, source] = source != target
    restart = scores = 0.15 * np.isin(np.arange(num_nodes), seeds)
    for _ in range(steps):
        scores = (
            restart + 0.85 * (adjacency / adjacency.sum(axis=0).clip(min=1)) @ scores
        )
    return scores


def test_scores_match_dense_power_iteration_on_graph_with_hub(spark, as_if_huge):
    rng = random.Random(1)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(70)]
    edges += (
        [(0, node) for node in range(30)]
        + [(node, 0) for node in range(20, 40)]
        + edges[:9]
    )
    host_edges = [(f"h{source}", f"h{target}") for source, target in edges] + [
        (None, "h1"),
        ("h1", ""),
        ("h1", None),
    ]
    seeds = [
        ("h0", "allow"),
        ("h1", "allow"),
        ("h1", "allow"),
        ("h2", "block"),
        ("h2", "allow"),
        (None, "block"),
    ]
    ranked_df = rank_hosts(
        make_df(spark, host_edges, EDGES),
        make_df(spark, [*seeds, ("h3", None)], SEEDS),
        PropagationConfig(steps=7),
    )
    trust = _power_iteration(40, edges, [0, 1], 7)
    distrust = _power_iteration(40, [edge[::-1] for edge in edges], [2], 7)
    scores_by_host = {host: scores for host, *scores, _ in collect_rows(ranked_df)}
    for node in range(40):
        assert scores_by_host.get(f"h{node}", [0, 0]) == pytest.approx(
            [trust[node], distrust[node]], abs=1e-11
        )


def test_blocks_link_farm_but_not_legitimate_link_targets(spark):
    edges = [
        ("library", "blog"),
        ("blog", "library"),
        ("farm1", "casino"),
        ("farm2", "farm1"),
        ("farm1", "farm2"),
    ]
    edges += [
        ("casino", "victim"),
        ("farm1", "library"),
        ("blog", "farm2"),
        ("island", "reef"),
    ]
    seeds_df = make_df(spark, [("library", "allow"), ("casino", "block")], SEEDS)
    ranked_df = rank_hosts(
        make_df(spark, edges, EDGES), seeds_df, PropagationConfig(steps=4)
    )
    verdicts = dict(collect_rows(ranked_df.select("host", "verdict")))
    assert verdicts == {
        "library": "allow",
        "blog": "allow",
        "casino": "block",
        "farm1": "block",
        "farm2": "block",
    }


def test_only_followable_links_to_other_hosts_become_edges(spark):
    html = """<A class=x HREF='HTTP://One.test/a'>1</A> <a href="//two.test?x">2</a> <a href=https://one.test>1</a>
        <a href="/local//x">no</a> <a rel="external nofollow" href="http://paid.test">no</a> <link href="//css.test">
        <!-- <a href="http://hidden.test"> --> <script>w('<a href="http://script.test">')</script>"""
    rows = [("http://Home.test/", html + "<a " * 50_000), ("http://empty.test", None)]
    pages_df = make_df(spark, rows, "url string, html string")
    assert_rows_equal(
        extract_hyperlinks(pages_df),
        [("home.test", "one.test"), ("home.test", "two.test")],
    )
    hosts_df = make_df(
        spark, [("m.site.test",), ("site.test",), ("10.0.0.1",), ("",)], "host string"
    )
    assert_rows_equal(
        build_domain_links(hosts_df),
        [("m.site.test", "site.test"), ("site.test", "m.site.test")],
    )


def test_longest_matching_rule_overrides_host_verdict(spark, as_if_huge):
    cases = [
        ("https://Bad.COM/X?q=/en/", "bad.com", "/X", "com/", "allow"),
        (
            "http://a.example.com/en/1#top",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("ftp://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", "block"),
        ("http://bad.com", "bad.com", "", None, "block"),
        ("http://bad.com", "bad.com", "", None, "block"),
        (
            "://É.net:80/fr/" + "x" * 100_000,
            "É.net:80",
            "/fr/" + "x" * 100_000,
            None,
            "allow",
        ),
        ("bad.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [case[:1] for case in cases], "url string")
    )
    verdicts_df = filter_urls(
        pages_df,
        make_df(spark, [("bad.com", 0.0, 0.15, "block")], RANKED_HOSTS_SCHEMA),
        URL_RULES,
    )
    assert verdicts_df.columns == [*pages_df.columns, "trust", "distrust"]
    assert_rows_equal(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_empty_tables(spark):
    ranked_df = rank_hosts(
        make_df(spark, [], EDGES), make_df(spark, [], SEEDS), PropagationConfig(steps=2)
    )
    assert (
        ranked_df.count()
        == filter_urls(make_df(spark, [], "url string"), ranked_df).count()
        == 0
    )


def test_every_fixture_page_gets_a_verdict(spark):
    rows = records(queries.url_verdicts(spark, data_dir("sf0.01")))
    assert sorted(row["page_id"] for row in rows) == sorted(
        row["page_id"] for row in load_fixture_rows("pages")
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    assert all(
        row["verdict"] == verdict_by_rule[row["rule"]] for row in rows if row["rule"]
    )
    assert {row["verdict"] for row in rows if not row["rule"]} == {"allow", "block"}
