"""Test URL rule matching against hand-computed cases and a brute-force reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from reelrank.llm import jobs, jobs_sql
from reelrank.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_trie,
    apply_url_rules,
    find_longest_match,
)
from reelrank.sources.storage import create_small_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.text("/xy", max_size=5)
RULES = st.lists(
    st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=25
)

# Synthetic test URLs.
LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/es/" + "b/" * 20_000
CASES = [
    (
        "https://WWW.Example.com/en/a?x=/#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
    ("http://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("http://example.com?/en/", "example.com", "", None, ALLOW),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
    ("x://É.NET/fr/\n://b.com/", "É.net", "/fr/\n://b.com/", "net/fr/", BLOCK),
    (f"://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "net/es/", BLOCK),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


@given(RULES, HOSTS, PATHS)
def test_trie_finds_longest_matching_rule(rules, host, path):
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best = max(
        matches,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK),
        default=None,
    )
    assert find_longest_match(build_trie(rules), host, path) == (
        best and (best.host + best.path, best.verdict)
    )


@pytest.mark.parametrize("cases", [CASES, []], ids=["odd", "empty"])
def test_url_edge_cases(spark, cases):
    pages = create_small_df(
        spark, [(None, case[0]) for case in cases], "page_id long, url string"
    )
    result = apply_url_rules(
        pages.withColumns({name: lit(1) for name in ("host", "rule", "verdict")}),
        jobs.URL_RULES,
    )
    assert_same_rows(
        collect_rows(result.select("url", "host", "path", "rule", "verdict")), cases
    )


def test_applies_default_verdict_and_rejects_invalid_verdict(spark):
    pages = create_small_df(spark, [("http://a.org/",)], "url string")
    assert apply_url_rules(pages, [], BLOCK).first().verdict == BLOCK
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages, [UrlRule("deny", "org")])


def test_url_verdicts_match_reference_sql(spark, medium_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, medium_dir), jobs_sql.URL_VERDICTS_SQL, medium_dir
    )


def test_trie_handles_many_rules_with_shared_path_prefix():
    trie = build_trie(
        [
            UrlRule(BLOCK if n % 2 else ALLOW, "example.org", f"/p/{n}")
            for n in range(100_000)
        ]
    )
    for n in range(0, 100_000, 3):
        expected = f"example.org/p/{n}", BLOCK if n % 2 else ALLOW
        assert find_longest_match(trie, "www.example.org", f"/p/{n}.html") == expected
    assert find_longest_match(trie, "example.org", "/p/") is None
