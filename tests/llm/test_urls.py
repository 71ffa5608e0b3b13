"""Test URL rules on handwritten cases and templates on unlabelled pages. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from storelens.llm import urls
from storelens.llm.queries import URL_RULES
from tests.llm.corpus import (
    VOCABULARY,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)
from tests.support import assert_rows, table

PAGES_SCHEMA = "url string, is_bad boolean"


def learn_and_classify_urls(pages, rules=(), **options):
    return urls.classify_urls(
        pages, urls.learn_templates(pages, col("is_bad"), **options), rules
    )


@pytest.fixture(scope="module")
def no_templates(spark):
    return urls.learn_templates(table(PAGES_SCHEMA), col("is_bad"))


def test_longest_matching_rule_takes_precedence(no_templates):
    cases = {
        "https://A.Example.COM/en/X?q=/": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/#a": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "http://É.net/es/a://b\n": ("É.net", "/es/a://b\n", "net/es/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = urls.classify_urls(
        table(PAGES_SCHEMA, "url", zip(cases)), no_templates, URL_RULES
    )
    assert_rows(
        result,
        "url host path rule verdict",
        [(url, *expected) for url, expected in cases.items()],
    )


def test_templates_propagate_verdicts_to_unlabelled_pages():
    rows = []
    for i, name in enumerate(VOCABULARY[:30]):
        rows += [(f"/user/{name}/shop", True), (f"/user/{name}/posts", i == 0)]
        rows += [
            (f"/{segment}/{i}.html", segment == "ads")
            for segment in ("ads", "de", "en")
        ]
    unlabelled = {
        "/user/newcomer/shop": ("/user/*/shop", "block"),
        "/user/newcomer//posts/": ("/user/*/posts", "allow"),
        "/ads/777.html": ("/ads/{n}.html", "block"),
        "/ads/1000.html": ("/ads/{n}.html", "allow"),
        "/en/777.html": ("/{de|...}/{n}.html", "allow"),
    }
    rows += [(path, None) for path in unlabelled]
    rows = [(f"http://a.test{path}", is_bad) for path, is_bad in rows]
    rows += [("http://b.test/ads/1.html", True)]
    result = learn_and_classify_urls(
        table(PAGES_SCHEMA, rows=rows), [urls.UrlRule("allow", "a.test", "/ads/1000")]
    )
    expected = [(path, *outcome) for path, outcome in unlabelled.items()]
    assert_rows(result.filter("is_bad IS NULL"), "path template verdict", expected)
    assert_rows(
        result.filter("host = 'b.test'"), "bad_share verdict", [(0.36, "allow")]
    )


def test_url_filter_handles_edge_cases_and_empty_input(no_templates):
    rows = [(None, None), ("", False), *[("x://h/" + "a/" * 20_000, True)] * 9]
    result = learn_and_classify_urls(
        add_conflicting_columns(table(PAGES_SCHEMA, rows=rows), "host", "bad"), levels=2
    ).collect()
    assert sorted(row.verdict for row in result) == ["allow"] * 2 + ["block"] * 9
    assert_conflicting_columns_preserved(result)
    assert urls.classify_urls(table(PAGES_SCHEMA), no_templates).isEmpty()
