"""Tests for the URL filter. All URLs are synthetic."""

from lauter.llm import queries, queries_sql
from lauter.llm.urls import SiteRule, UrlFilter
from tests.helpers import to_multiset
from tests.llm.corpus import run_sql

URL_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("casino.com/en/", "", "", None, "block"),
    (
        "HTTP://WWW.Example.COM/en/A?x=/y#z",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/casino", "example.com", "/EN/casino", "com/", "allow"),
    ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
    ("http://net/fr/\n", "net", "/fr/\n", "net/fr/", "block"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://É.org/essex-alphabets", "É.org", "/essex-alphabets", None, "allow"),
    ("http://a.org/%43asino888", "a.org", "/%43asino888", None, "block"),
    ("http://a.org/pills/pills/pills", "a.org", "/pills/pills/pills", None, "allow"),
    ("http://a.org/free-click", "a.org", "/free-click", None, "allow"),
    ("http://a.org/free-click?win", "a.org", "/free-click", None, "block"),
    *[("http://cheap-pills.org/", "cheap-pills.org", "/", None, "block")] * 2,
    (
        "http://" + "a." * 100_000 + "net/es/",
        "a." * 100_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
]


def test_url_filter_matches_sql(spark, sample_dir):
    assert to_multiset(queries.url_filter(spark, sample_dir)) == to_multiset(
        run_sql(sample_dir, queries_sql.URL_FILTER)
    )


def test_site_rules_and_terms_respect_boundaries(spark, table, tmp_path):
    pages_df = table(
        "page_id long, url string",
        [(page_id, row[0]) for page_id, row in enumerate(URL_CASES)],
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = sorted(queries.url_filter(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in actual] == [row[1:] for row in URL_CASES]
    assert to_multiset(actual) == to_multiset(
        run_sql(str(tmp_path), queries_sql.URL_FILTER)
    )


def test_block_rule_wins_length_tie_and_term_lists_may_be_empty(table):
    url_filter = UrlFilter(
        [SiteRule("a.org", "/", True), SiteRule("org", "/ab", False)],
        strict=(),
        soft={},
    )
    verdicts_df = url_filter(table("url string", [("x://a.org/abc",), ("casino",)]))
    assert verdicts_df.select("rule", "verdict").collect() == [
        ("org/ab", "block"),
        (None, "allow"),
    ]
