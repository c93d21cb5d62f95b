"""Tests for URL rule matching and block propagation to aliases. All sites are fictional."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.settings import LARGE_SCALE_SETTINGS, session_settings
from txnlens.llm import urls
from txnlens.llm.graph import connected_components
from txnlens.llm.queries import URL_RULES
from txnlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from txnlens.sources.scratch import create_literal_df


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "url string, html string")
    )


def make_canonical_html(target):
    return f'<html><head><link href="{target}" rel="canonical"></head>'


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_longest_matching_rule_takes_precedence(spark, settings):
    expected = [
        (
            "HTTP://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, ALLOW),
        ("://com/de/", "com", "/de/", "com/de/", BLOCK),
        ("://com/de/", "com", "/de/", "com/de/", BLOCK),
        (f"x://{'a.' * 5000}com/fr/", f"{'a.' * 5000}com", "/fr/", "com/fr/", ALLOW),
        ("http://É.tie.test/a", "É.tie.test", "/a", "tie.test", ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    edge_case_rules = [
        (BLOCK, "TIE.test", None),
        (ALLOW, "tie.test", ""),
        (BLOCK, None, "/"),
    ]
    with session_settings(spark, settings):
        pages_df = make_pages_df(spark, [(row[0], None) for row in expected])
        result_df = apply_url_rules(
            pages_df, create_rules_df(spark, [*URL_RULES, *URL_RULES, *edge_case_rules])
        )
        assert_same_rows(
            result_df.select("url", "host", "path", "rule", "verdict"), expected
        )


def test_blocks_propagate_to_aliases_except_explicitly_allowed_urls(spark):
    meta_refresh_html = "<META content='0; URL=/next?a=1&amp;b=2' http-equiv=Refresh>"
    inert_links_html = f"<!-- {make_canonical_html('//bad.test/')} --><script>'{make_canonical_html('//bad.test/')}'</script>"
    rows = [
        (
            "http://mirror.test/page#top",
            make_canonical_html("https://bad.test/uncrawled"),
            BLOCK,
        ),
        ("http://short.test/a", meta_refresh_html, BLOCK),
        ("http://good.test/", make_canonical_html("//mirror.test/page"), ALLOW),
        (
            "http://bad.test/escape",
            make_canonical_html("http://good.test/other"),
            BLOCK,
        ),
        ("http://twin.test/a", make_canonical_html("b"), ALLOW),
        ("http://quoting.test/", inert_links_html, ALLOW),
        (
            "http://styled.test/",
            '<link rel="stylesheet" href="http://bad.test/">',
            ALLOW,
        ),
        (None, make_canonical_html("http://bad.test/"), ALLOW),
    ]
    redirects = [
        ("http://short.test/next?a=1&b=2", "https://mirror.test/page"),
        (None, None),
    ]
    results = apply_url_rules(
        make_pages_df(spark, [row[:2] for row in rows]),
        create_rules_df(spark, [(BLOCK, "bad.test", "/"), (ALLOW, "good.test", "/")]),
        create_literal_df(spark, redirects, "source string, target string"),
    ).collect()
    assert_same_rows([(page.url, page.html, page.verdict) for page in results], rows)
    blocked_aliases = {
        page.blocked_alias
        for page in results
        if page.verdict == BLOCK and not page.rule
    }
    assert blocked_aliases == {"bad.test/uncrawled"}


def test_resolve_url_matches_urljoin(spark):
    targets = [
        "g",
        "./g/",
        "/g?x",
        "//h.test/g",
        "?y",
        "../g#s",
        "../../../g",
        ".",
        "ftp://i.test",
    ]
    pairs = [
        (base, target)
        for base in ("http://a.test/b/c/d?q", "https://a.test")
        for target in targets
    ]
    links_df = create_literal_df(spark, pairs, "base string, target string")
    resolved_df = links_df.select("*", urls.resolve_url(F.col("base"), F.col("target")))
    assert_same_rows(resolved_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(150)] + [(1000, 1001 + n) for n in range(100)]
    edges += [tuple(rng.sample(range(2000, 2100), 2)) for _ in range(50)]
    edges_df = create_literal_df(
        spark, [*edges, *edges, (7, 7), (5000, None)], "a bigint, b bigint"
    )
    actual = dict(connected_components(edges_df).collect())
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert {node: expected[component] for node, component in actual.items()} == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_empty_tables(spark):
    assert (
        to_tuples(
            apply_url_rules(make_pages_df(spark, []), create_rules_df(spark, URL_RULES))
        )
        == []
    )
    unmatched_df = apply_url_rules(
        make_pages_df(spark, [("http://a.com/de/", "")]), create_rules_df(spark, [])
    )
    assert to_tuples(unmatched_df.select("rule", "verdict")) == [(None, ALLOW)]
