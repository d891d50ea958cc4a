import random
from importlib import resources

import duckdb
import numpy as np
import pytest

from playlake.llm import queries, tables, url_filter
from tests.llm.corpora import with_conflicting_columns

# All hosts and pages in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "https://",
    "https://com",
    "https://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a#/b",
    "https://a.www.example.com/en/",
    "https://xwww.example.com/en/",
    "https://example.com/EN/",
    "https://notexample.com/en/",
    "https://example.com:80/en/",
    "https://İx.net/es/?u=http://example.com/",
    "https://a.net/fr",
    "https://" + "a." * 50_000 + "net/fr/\n",
]


def pages(spark, rows: list):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def rules(spark, rows: list):
    return spark.createDataFrame(rows, url_filter.RULE_SCHEMA)


def assert_verdicts_match_rules(verdicts_df, pages_df):
    connection = duckdb.connect()
    connection.register("pages", pages_df.select("page_id", "url").toArrow())
    sql = (resources.files("playlake.llm") / "sql" / "url_rule_verdicts.sql").read_text(
        encoding="utf-8"
    )
    expected = sorted(connection.sql(sql).fetchall())
    assert [
        (*row[:4], row.rule and row.verdict)
        for row in verdicts_df.orderBy("page_id").collect()
    ] == expected


def test_query_applies_rules_without_python_udfs(spark, delivered):
    verdicts_df = queries.url_verdicts(spark, delivered("sf0.01"))
    assert not any(
        name in verdicts_df._jdf.queryExecution().executedPlan().toString()
        for name in ("Python", "Arrow")
    )
    assert_verdicts_match_rules(
        verdicts_df, tables.read(spark, delivered("sf0.01"), "pages")
    )


def test_handles_edge_case_urls_and_invalid_rules(spark, no_broadcast):
    pages_df = pages(spark, [(i, url, None) for i, url in enumerate(EDGE_CASE_URLS)])
    noisy_rules = [
        *queries.URL_RULES * 2,
        (None, "com", "/en/a"),
        ("block", None, "/"),
        ("maybe", "com", "/en/a"),
    ]
    assert_verdicts_match_rules(
        url_filter.classify_pages(pages_df, rules(spark, noisy_rules)), pages_df
    )


def test_classifies_hosts_by_link_graph(spark):
    links = {
        "good.com": ["friend.org", "news.org"],
        "news.org": ["spam.net"],
        "farm.org": ["spam.net"],
        "feeder.org": ["farm.org"],
        "spam.net": ["victim.org"],
        "friend.org": [],
        "victim.org": ["victim.org"],
        "lonely.org": [],
    }
    anchor_template = '<A class=x HREF="//{0}/p">x</a><a href="/{0}">'
    rows = [
        (
            None,
            f"https://{host}/",
            "".join(anchor_template.format(target.upper()) for target in links[host]),
        )
        for host in links
    ]
    rules_df = rules(spark, [("allow", "com", None), ("block", "net", "")])
    verdicts_df = url_filter.classify_pages(pages(spark, rows * 2), rules_df)
    blocked_hosts = sorted(
        row.host for row in verdicts_df.where("verdict = 'block'").collect()
    )
    assert verdicts_df.count() == 16 and blocked_hosts == sorted(
        ["farm.org", "feeder.org", "spam.net"] * 2
    )


def test_scores_match_exact_pagerank_solution(spark, no_broadcast):
    rng = random.Random(4)
    edges = {(rng.randrange(30), rng.randrange(30)) for _ in range(60)} | {
        (n, 7) for n in range(20)
    }
    links_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("0", True), ("1", True), ("7", False)], "host string, trusted boolean"
    )
    scores = {
        int(row.host): row
        for row in url_filter.propagate_trust(
            links_df, seeds_df, damping=0.5, tolerance=1e-4
        ).collect()
    }
    adjacency = np.zeros((30, 30))
    adjacency[tuple(zip(*edges))] = 1
    for column, matrix, seed_nodes in [
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [7]),
    ]:
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transitions.T, 0.5 * np.isin(np.arange(30), seed_nodes)
        )
        assert [
            scores[n][column] if n in scores else 0 for n in range(30)
        ] == pytest.approx(expected, abs=3e-4)


def test_query_converges_to_pagerank_solution_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    hosts = [f"h{n}.{['com', 'net', 'org', 'org'][n % 4]}" for n in range(2000)]
    adjacency = np.zeros((2000, 2000))
    for n in range(2000):
        adjacency[n, rng.sample(range(2000), 8)] = 1
    rows = [
        (
            n,
            f"https://{host}/es/",
            "".join(
                f'<a href="https://{hosts[target]}/">'
                for target in np.flatnonzero(adjacency[n])
            ),
        )
        for n, host in enumerate(hosts)
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    push_calls, original_push = [], url_filter._pushed
    monkeypatch.setattr(
        url_filter,
        "_pushed",
        lambda *args: push_calls.append(args) or original_push(*args),
    )
    result = queries.url_verdicts(spark, str(tmp_path)).orderBy("page_id").toPandas()

    np.fill_diagonal(adjacency, 0)
    for column, matrix, tld_index in [
        ("trust", adjacency, 0),
        ("distrust", adjacency.T, 1),
    ]:
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(2000) - 0.85 * transitions.T,
            0.15 * (np.arange(2000) % 4 == tld_index),
        )
        assert np.abs(result[column] - expected).sum() <= 1e-3
    unmatched_pages = result[result.rule.isna()]
    assert (
        (unmatched_pages.verdict == "block")
        == (unmatched_pages.distrust > unmatched_pages.trust.clip(0.02))
    ).all()
    # Plain power iteration needs 85 iterations to reach the tolerance from 1,000 seeds.
    assert unmatched_pages.verdict.nunique() == 2 and len(push_calls) <= 5


def test_cached_edges_are_not_shuffled_and_hub_edges_are_salted(
    spark, no_broadcast, monkeypatch
):
    plans = []
    max_group_sizes = []
    original_push = url_filter._pushed

    def spy_on_push(state_df, transitions_df, hubs):
        max_group_sizes.append(
            transitions_df.groupBy("host", "trusted", "share")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        plans.append(
            original_push(state_df, transitions_df, hubs)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return original_push(state_df, transitions_df, hubs)

    monkeypatch.setattr(url_filter, "_pushed", spy_on_push)
    links_df = spark.createDataFrame(
        [("seed", "hub"), *(("hub", str(n)) for n in range(400))], ["source", "target"]
    )
    seeds_df = spark.createDataFrame([("seed", True)], "host string, trusted boolean")
    result = (
        url_filter.propagate_trust(links_df, seeds_df, edges_per_share=50)
        .where("host NOT IN ('seed', 'hub')")
        .collect()
    )
    assert [row.trust for row in result] == pytest.approx(
        [0.15 * 0.85**2 / 400] * 400
    ) and max_group_sizes[0] < 100
    plan_lines = plans[0].splitlines()
    edge_scan_parents = [
        " ".join(plan_lines[n - 2 : n])
        for n, line in enumerate(plan_lines)
        if "InMemoryTableScan" in line
    ]
    assert edge_scan_parents and not any(
        "Exchange" in text for text in edge_scan_parents
    )


def test_handles_conflicting_rules_and_empty_tables(spark):
    conflicting_rules_df = rules(
        spark, [("allow", "a.org", "/"), ("block", "a.org", "/")]
    )
    pages_df = pages(spark, [(1, "http://a.org/", "")])
    assert (
        url_filter.classify_pages(pages_df, conflicting_rules_df).first().verdict
        == "block"
    )
    assert (
        url_filter.classify_pages(pages_df, conflicting_rules_df.limit(0))
        .first()
        .verdict
        == "allow"
    )
    assert (
        url_filter.classify_pages(pages_df.limit(0), conflicting_rules_df).collect()
        == []
    )


def test_distrust_propagates_through_wide_fan_out_and_fan_in(spark):
    farm_hosts = [f"farm{i}.org" for i in range(1000)]
    links = {"spam.net": [], "hub.org": farm_hosts} | dict.fromkeys(
        farm_hosts, ["spam.net"]
    )
    rows = [
        (
            None,
            f"https://{host}/",
            "".join(f'<a href="//{target}/">' for target in links[host]),
        )
        for host in links
    ]
    verdicts_df = url_filter.classify_pages(
        pages(spark, rows), rules(spark, [("block", "net", "")])
    )
    hub = verdicts_df.where("host = 'hub.org'").first()
    assert hub.distrust == pytest.approx(0.15 * 0.85**2) and hub.verdict == "block"
