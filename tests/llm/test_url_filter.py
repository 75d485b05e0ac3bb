"""Tests for URL rule matching and verdict propagation to aliases."""

import pytest

from airlake.llm.queries import URL_RULES
from airlake.llm.url_filter import apply_url_rules, match_rules
from tests.builders import make_dataframe, rows_of
from tests.llm.samples import PAGES_SCHEMA, add_conflicting_columns

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


@pytest.fixture
def judge(spark):
    def run_filter(pages: list[tuple], redirects: list[tuple] = ()):
        pages_df = add_conflicting_columns(make_dataframe(spark, PAGES_SCHEMA, pages))
        return apply_url_rules(
            pages_df,
            make_dataframe(spark, RULES_SCHEMA, URL_RULES),
            make_dataframe(spark, "url STRING, target STRING", redirects),
        )

    return run_filter


def test_longest_matching_rule_takes_precedence(judge):
    cases = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "ftp://www.example.com/de/",
            "www.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://Élan.org/fr/\nx", "Élan.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://planet/?to=http://x.net/", "planet", "/", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = [(page_id, case[0], None) for page_id, case in enumerate(cases)]
    actual = rows_of(
        judge([*pages, (None, cases[1][0]), pages[0]]),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert actual == [expected[0], *expected, (None, *cases[1][1:])]


def test_block_propagates_to_aliases_unless_one_matches_an_allow_rule(judge):
    def make_canonical_link(target: str) -> str:
        return f"<head><LINK href='{target}' rel=Canonical></head>"

    pages = {
        "http://mirror.test/a": (make_canonical_link("https://spam.net/a"), "block"),
        "http://mirror.test/deep/b": (
            "x " * 500_000 + make_canonical_link("../a#top"),
            "block",
        ),
        "http://go.test/": (
            '<meta http-equiv="refresh" content="0; URL=//mirror.test/a?utm_source=x">',
            "block",
        ),
        "https://user@spam.net:443/b": ("", "block"),
        "http://hop.test/0": (None, "block"),
        "http://target.test/": (None, "block"),
        "http://example.com/de/x": (
            make_canonical_link("http://target.test/"),
            "block",
        ),
        "http://good.org/fr/": (make_canonical_link("http://other.net/"), "allow"),
        "http://other.net/": (None, "block"),
        "http://between.test/": (make_canonical_link("http://other.net/"), "allow"),
        "http://quoting.test/": (
            f"<!-- {make_canonical_link('https://spam.net/a')} -->",
            "allow",
        ),
        "http://broken.test/": (make_canonical_link("http://[nowhere"), "allow"),
        "http://mirror.test/a?page=2": (make_canonical_link(""), "allow"),
    }
    redirect_cycle = [
        (f"http://hop.test/{n}", f"http://hop.test/{(n + 1) % 300}") for n in range(300)
    ]
    redirects = [
        *redirect_cycle,
        ("http://hop.test/150", "http://end.net/"),
        (None, "http://end.net/"),
    ]
    verdicts_df = judge(
        [
            (page_id, url, html)
            for page_id, (url, (html, _)) in enumerate(pages.items())
        ],
        redirects,
    )
    actual = rows_of(verdicts_df, "page_id", "verdict", "alias_rule")
    assert [verdict for _, verdict, _ in actual] == [
        verdict for _, verdict in pages.values()
    ]
    assert [actual[page_id][2] for page_id in (0, 5, 6, 9)] == [
        "net/",
        "example.com/de/",
        None,
        "org/fr/",
    ]


def test_allow_takes_precedence_among_equal_length_rules(spark):
    rules = [
        ("a.test", "/", "block"),
        ("TEST", "/ab", "allow"),
        ("b.test", None, "block"),
        (None, "/", "block"),
    ]
    urls_df = make_dataframe(
        spark,
        "url STRING",
        [("http://a.test/abc",), ("http://b.test",), ("http://c.test/",)],
    )
    assert rows_of(
        match_rules(urls_df, make_dataframe(spark, RULES_SCHEMA, rules * 2))
    ) == [
        ("http://a.test/abc", "test/ab", "allow"),
        ("http://b.test", "b.test", "block"),
    ]


def test_empty_input_returns_no_rows(judge):
    assert judge([]).isEmpty()
