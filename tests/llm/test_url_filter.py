"""Tests for URL rules, and for trust propagation against the exact solution. Hosts are fictional."""

import random

import numpy as np
from pyspark.sql.functions import col, when, xxhash64

from covercount.llm import queries, url_filter
from covercount.llm.url_filter import ALLOW, BLOCK, Rule
from tests.llm.support import (
    assert_matches_corpus_sql,
    preserves_colliding_columns,
    table,
    with_colliding_columns,
)
from tests.support import get_final_plan, collect_sorted_tuples

PAGES_SCHEMA = "url string, html string"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def page(host, *targets):
    return f"http://{host}/", "".join(
        f'<a href="https://{target}/x">x</a>' for target in targets
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "http://Example.ORG": ("example.org", "", None, None),
        "http://É.example.org/es/?u=a://com/": (
            "É.example.org",
            "/es/",
            "example.org/es/",
            BLOCK,
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/#/es/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org/en/12\n": (
            "example.org",
            "/en/12\n",
            "example.org/en/1",
            BLOCK,
        ),
        "://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "http://a.com?/de/": ("a.com", "", None, None),
    }
    pages_df = table(spark, PAGES_SCHEMA, [(url, None) for url in cases])
    actual = url_filter.apply_rules(pages_df, queries.URL_RULES).collect()
    assert {row.url: row[2:] for row in actual} == cases


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "a.test")]
    pages_df = table(spark, PAGES_SCHEMA, [page("a.test")])
    assert url_filter.apply_rules(pages_df, rules).first().verdict == BLOCK


def test_extracts_links_only_from_anchors_to_other_hosts(spark):
    html = """<A class=x HREF = 'HTTP://B.test/1'><a href=//c.test><a href="/own">
        <img src="//d.test"><a data-href="//e.test"><abbr href="//f.test"><a href="//m.a.test/">"""
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [("http://m.a.test/", "<a " * 50_000 + html), page("10.0.0.1")],
    )
    assert collect_sorted_tuples(url_filter.extract_hyperlinks(pages_df)) == [
        ("m.a.test", "b.test"),
        ("m.a.test", "c.test"),
    ]
    bidirectional_links = [("a.test", "m.a.test"), ("m.a.test", "a.test")]
    assert (
        collect_sorted_tuples(url_filter.build_domain_links(pages_df))
        == bidirectional_links
    )


def test_scores_match_exact_pagerank_solution(spark, as_if_large):
    rng = random.Random(1)
    edges = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(40)) for _ in range(120)
    ]
    adjacency = np.zeros((40, 40))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)
    seeds = np.zeros((2, 40))
    seeds[0, :3], seeds[1, 37:] = (1, 1, 0.5), 1

    result_df = url_filter.propagate_trust(
        table(
            spark, "source string, target string", [(str(a), str(b)) for a, b in edges]
        ),
        table(spark, SEEDS_SCHEMA, [*zip(map(str, range(40)), *seeds)]),
        tolerance=1e-3,
    )
    hosts_df = spark.range(40).withColumn("node", xxhash64(col("id").cast("string")))
    scores_df = hosts_df.join(result_df, "node", "left").fillna(0)
    scores = np.array(collect_sorted_tuples(scores_df, "id", "trust", "distrust"))
    for graph, seed, score in zip((adjacency, adjacency.T), seeds, scores.T[1:]):
        transition_matrix = graph / graph.sum(axis=1, keepdims=True).clip(min=1)
        expected = np.linalg.solve(np.eye(40) - 0.85 * transition_matrix.T, 0.15 * seed)
        assert np.abs(score - expected).sum() < 1e-3 * seed.sum()


def test_distrust_propagates_only_backward_along_links(spark):
    rows = [
        page("good.test", "news.test"),
        page("news.test", "bad.test", "good.test"),
        page("bad.test", "victim.test"),
        page("victim.test"),
        page("farm.test", "bad.test"),
        page("farm.test", "bad.test"),
        page("feeder.test", "farm.test"),
        page("ruled.test", "bad.test"),
        page("listed.test"),
        ("http://lonely.test/", None),
        (None, page("", "bad.test")[1]),
    ]
    rules = [
        Rule(ALLOW, "good.test"),
        Rule(BLOCK, "bad.test"),
        Rule(ALLOW, "ruled.test"),
    ]
    seeds_df = table(spark, SEEDS_SCHEMA, [("listed.test", None, 1)])
    pages_df = with_colliding_columns(
        table(spark, PAGES_SCHEMA, rows), "host", "verdict", "trust"
    )
    verdicts_df = url_filter.filter_urls(pages_df, rules, seeds=seeds_df)
    actual = verdicts_df.collect()
    blocked = sorted(row.host for row in actual if row.verdict != ALLOW)
    assert blocked == [
        "bad.test",
        "farm.test",
        "farm.test",
        "feeder.test",
        "listed.test",
    ]
    assert len(actual) == len(rows) and preserves_colliding_columns(actual)
    assert "Python" not in get_final_plan(verdicts_df)


def test_link_farm_is_blocked_regardless_of_size(spark):
    farm_hosts, farm_referrers, portal_referrers = (
        [f"{prefix}{n}.test" for n in range(300)] for prefix in "abc"
    )
    rows = [
        page("bad.test"),
        page("good.test", "portal.test"),
        page("portal.test", "bad.test"),
        *(page(host, "bad.test", *farm_hosts) for host in farm_hosts),
        *(page(host, farm_hosts[0]) for host in farm_referrers),
        *(page(host, "portal.test") for host in portal_referrers),
    ]
    rules = [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    actual = url_filter.filter_urls(table(spark, PAGES_SCHEMA, rows), rules).collect()
    blocked = {row.host for row in actual if row.verdict == BLOCK}
    assert len(blocked) == 601 and blocked == {"bad.test", *farm_hosts, *farm_referrers}


def test_empty_input_returns_no_rows(spark):
    assert url_filter.filter_urls(table(spark, PAGES_SCHEMA, []), []).collect() == []


def test_rule_based_verdicts_match_sql(spark, sample_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    result_df = queries.url_verdicts(spark, sample_dir)
    result_df = result_df.select("page_id", "host", "path", "rule", rule_verdict)
    assert_matches_corpus_sql(result_df, "fitting_url_rules", sample_dir)
