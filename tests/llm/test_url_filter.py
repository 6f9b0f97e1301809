"""Tests for URL filtering. All sites in this file are fictional."""

import random
from urllib.parse import urljoin

import pytest

from alertrisk.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from alertrisk.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from alertrisk.operators import joins
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, run_sql
from tests.support import assert_same_rows, get_executed_plan

PAGES_SCHEMA = "page_id long, url string, html string"
URL_CASES = [
    (
        "https://Shop.EXAMPLE.com/en/1?x=/y#z",
        "shop.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", ALLOW),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", ALLOW),
    ("http://example.com?u=http://net/es/", "example.com", "", None, ALLOW),
    ("://É.NET/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", BLOCK),
    ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
    (
        "x://" + "a." * 50_000 + "net/es/",
        "a." * 50_000 + "net",
        "/es/",
        "net/es/",
        BLOCK,
    ),
    ("example.net/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_longest_matching_rule_applies_to_edge_case_and_duplicate_urls(spark):
    expected = [(page_id, *case) for case in URL_CASES for page_id in (1, 1, None)]
    pages_df = spark.createDataFrame(
        [(*row[:2], None) for row in expected], PAGES_SCHEMA
    )
    pages_df = pages_df.selectExpr(
        "*", *(f"0 AS {name}" for name in ("host", "rule", "verdict", "target", "root"))
    )
    assert to_multiset(
        apply_url_rules(pages_df, create_rule_table(spark, URL_RULES)).drop(
            "blocked_alias"
        )
    ) == to_multiset(expected)


def test_large_single_host_blocklist_matches_with_salted_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    rules_df = spark.sql(
        f"SELECT '{BLOCK}' verdict, 'big.test' host, '/' || id || '/' path FROM range(0, 50000, 2)"
    )
    pages_df = spark.range(3_000).selectExpr(
        "id AS page_id", "'http://www.big.test/' || 7 * id || '/page' AS url"
    )
    expected = [(n, None if n % 2 else f"big.test/{7 * n}/") for n in range(3_000)]
    assert to_multiset(
        apply_url_rules(pages_df, rules_df), "page_id", "rule"
    ) == to_multiset(expected)


def test_blocks_propagate_to_aliases_unless_an_alias_is_allowed(spark):
    def build_canonical_link(url):
        return f'<LINK href="{url}" rel=canonical>'

    verdict_by_page = {
        (
            "http://copy.test/1",
            build_canonical_link("https://bad.test/a?utm_source=x"),
        ): BLOCK,
        (
            "http://hop.test/",
            "<meta content='0; URL=//copy.test/1#top' http-equiv='Refresh'>",
        ): BLOCK,
        ("https://HOP.test", None): BLOCK,
        ("http://chain.test/0", ""): BLOCK,
        (
            "http://quote.test/",
            f"<!-- {build_canonical_link('http://bad.test/a')} -->",
        ): ALLOW,
        ("http://copy.test/1?page=2", ""): ALLOW,
        ("http://good.test/", build_canonical_link("http://bad.test/b")): ALLOW,
        ("http://bad.test/b", ""): BLOCK,
        ("http://between.test/", build_canonical_link("http://bad.test/b")): ALLOW,
        ("http://both.test/", ""): ALLOW,
    }
    redirect_chain = [f"http://chain.test/{n}" for n in range(12)] + [
        "http://bad.test/c",
        None,
    ]
    rules = [
        (BLOCK, "BAD.test", "/"),
        (ALLOW, "good.test", "/"),
        (BLOCK, "both.test", "/"),
        (ALLOW, "both.test", "/"),
    ]
    result_rows = apply_url_rules(
        spark.createDataFrame([(0, *page) for page in verdict_by_page], PAGES_SCHEMA),
        create_rule_table(spark, rules),
        spark.createDataFrame(
            list(zip(redirect_chain, redirect_chain[1:])), "url string, target string"
        ),
    ).collect()
    assert {row.url: row.verdict for row in result_rows} == {
        url: verdict for (url, _), verdict in verdict_by_page.items()
    }
    assert {row.blocked_alias for row in result_rows} == {
        None,
        "https://bad.test/a?utm_source=x",
        "http://bad.test/c",
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_verdicts_on_random_alias_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    verdict_by_site = {"bad": BLOCK, "good": ALLOW}
    sampled_sites = rng.choices([*verdict_by_site, "any"], [3, 1, 20], k=400)
    site_by_url = {
        f"http://{site}.test/{n}": site for n, site in enumerate(sampled_sites)
    }
    urls = list(site_by_url)
    links = [rng.sample(urls, 2) for _ in range(170)] + [
        (url, urls[0]) for url in urls[:40]
    ]
    roots = brute_force.smallest_linked(urls, links)
    expected = []
    for url in urls:
        aliases = {
            site_by_url[other]: other
            for other in sorted(urls, reverse=True)
            if roots[other] == roots[url]
        }
        blocked_alias = (
            aliases.get("bad")
            if site_by_url[url] == "any" and "good" not in aliases
            else None
        )
        expected.append(
            (
                url,
                verdict_by_site.get(
                    site_by_url[url], BLOCK if blocked_alias else ALLOW
                ),
                blocked_alias,
            )
        )

    def build_html(url):
        return "".join(
            f'<link rel="canonical" href="{target}">'
            for source, target in links[::2]
            if source == url
        )

    result_df = apply_url_rules(
        spark.createDataFrame(
            [(n, url, build_html(url)) for n, url in enumerate(urls)], PAGES_SCHEMA
        ),
        create_rule_table(
            spark,
            [
                (verdict, f"{site}.test", "/")
                for site, verdict in verdict_by_site.items()
            ],
        ),
        spark.createDataFrame(links[1::2], "url string, target string"),
    )
    assert to_multiset(result_df, "url", "verdict", "blocked_alias") == to_multiset(
        expected
    ) and any(row[2] for row in expected)


def test_relative_links_are_resolved(spark):
    links = [
        "/bad/1",
        "../bad/2",
        "./x/../../bad/3?a=../b",
        "../../../bad/4",
        "../bad/.",
        "bad/5",
        "?bad",
        "#bad",
    ]
    pages = [
        (n, f"http://s{n}.test/dir/page", f"<link rel='canonical' href='{href}'>")
        for n, href in enumerate(links)
    ]
    result_df = apply_url_rules(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        create_rule_table(spark, [(BLOCK, "test", "/bad/")]),
    )
    expected = [(n, urljoin(url, links[n]) if n < 5 else None) for n, url, _ in pages]
    assert to_multiset(result_df, "page_id", "blocked_alias") == to_multiset(expected)


@pytest.mark.parametrize("pages", [[], [(1, "http://a.test/")]])
def test_all_pages_are_allowed_without_rules_or_html(spark, pages):
    result_df = apply_url_rules(
        spark.createDataFrame(pages, "page_id long, url string"),
        create_rule_table(spark, []),
    )
    assert to_multiset(result_df, "verdict") == to_multiset([ALLOW] for _ in pages)


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    result_df = url_verdicts(spark, data_dir).drop("blocked_alias")
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
    assert_same_rows(result_df.toArrow(), run_sql(URL_VERDICTS_SQL, data_dir, "pages"))
