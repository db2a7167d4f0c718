"""Tests for URL filtering. All URLs and credentials are synthetic."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatledger.llm import url_filter
from seatledger.llm.url_filter import (
    Rule,
    RuleTrie,
    classify_urls,
    filter_allowed_pages,
    parse_rules,
)
from seatledger.sources.tables import local_table
from tests.llm.corpora import CLASHING_NAMES

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "WWW.example.com", "/en/"),
    ("block", "example.com", "/en/a/very/long/pre"),
    ("block", "é.org", None),
    *[("allow", "both.org", "/"), ("block", "both.org", "/")] * 2,
    ("allow", "a.tie.org", "/"),
    ("block", "tie.org", "/x/"),
]
URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http:///en/",
        "http://com",
        "http://example.com?/en/",
    ),
    *("HTTP://WWW.Example.COM/en/", "http://example.com/EN/", "http://example.com/en"),
    *(
        "http://notexample.com/en/",
        "http://example.com.evil/en/",
        "http://.example.com/en//",
    ),
    *("http://www.example.com/en/a/very/long/prefix#x", "a://b/c://example.com/en/"),
    *(
        "x://é.org",
        "x://É.org/",
        "x://both.org/",
        "x://a.tie.org/x/",
        "x://a\n.com/\n?\n",
    ),
    *(
        "http://me:secret@example.com.:80/en/",
        f"x://{'a.' * 50_000}example.com/en{'/b' * 50_000}",
    ),
]


def best_rule(rules, host: str, path: str) -> tuple | None:
    normalized = (
        (verdict, rule_host.encode().lower().decode(), prefix or "")
        for verdict, rule_host, prefix in rules
    )
    matches = (
        (len(rule_host + prefix), len(rule_host), verdict, rule_host, prefix)
        for verdict, rule_host, prefix in normalized
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    )
    return max(matches, default=None)


def brute_force(rules, url: str | None, default: str = "allow") -> tuple:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host = host.encode().lower().decode()
    path = slash + rest
    best = best_rule(rules, host, path)
    return url, host, path, best and best[3] + best[4], best[2] if best else default


def rule_table(spark, rules):
    return local_table(spark, rules, "verdict string, host string, path string")


def page_table(spark, urls):
    pages = local_table(spark, [(url,) for url in urls], "url string").repartition(3)
    extra_columns = [
        *CLASHING_NAMES,
        "page",
        "winner",
        "node",
        "Host",
        "verdict",
        "a.b",
    ]
    return pages.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from(["allow", "block"]), HOSTS, PATHS)), HOSTS, PATHS
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    trie = RuleTrie(
        Rule(len(rule_host + prefix), len(rule_host), v, rule_host, prefix)
        for v, rule_host, prefix in rules
    )
    assert trie.longest_match(host, path) == best_rule(rules, host, path)


@pytest.mark.parametrize("limit", [None, "MAX_TRIE_STEPS", "MAX_TRIE_BYTES"])
def test_verdicts_match_brute_force_with_or_without_broadcast(
    spark, monkeypatch, no_broadcasts, limit
):
    if limit:
        monkeypatch.setattr(url_filter, limit, 10)
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randrange(6)))

    rules = RULES + [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(150)
    ]
    urls = URLS * 2 + ["x://" + "".join(generate_host_and_path()) for _ in range(1500)]
    classified_df = classify_urls(
        page_table(spark, urls), rule_table(spark, rules), default="block"
    )
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force(rules, url, "block") for url in urls
    )
    assert (
        "Join" in classified_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(limit)


def test_filter_preserves_columns_and_ignores_ports_with_bare_hosts(spark):
    pages = page_table(
        spark, ["http://me:secret@example.com.:80/en/", "x://example.com/en/", None]
    )
    rules = rule_table(spark, RULES)
    allowed_df = filter_allowed_pages(pages, rules)
    assert (
        allowed_df.columns == pages.columns
        and allowed_df.filter("verdict = 'extra'").count() == 2
    )
    assert [
        row.url for row in filter_allowed_pages(pages, rules, bare_hosts=True).collect()
    ] == [None]


def test_parse_rules_skips_comments_and_blank_lines(spark):
    entries = [
        ("block", entry) for entry in (" a.org\r", "b.org/x/y", "# c.org", " ", None)
    ]
    rules = parse_rules(local_table(spark, entries, "verdict string, entry string"))
    assert sorted(rules.collect()) == [
        ("block", "a.org", ""),
        ("block", "b.org", "/x/y"),
    ]


def test_empty_tables(spark):
    assert (
        classify_urls(page_table(spark, []), rule_table(spark, RULES)).collect() == []
    )
    classified_df = classify_urls(
        page_table(spark, ["x://a.com/"]), rule_table(spark, [])
    )
    assert classified_df.select("rule", "verdict").collect() == [(None, "allow")]


@pytest.mark.parametrize(
    "rule", [("deny", "com", "/"), (None, "com", "/"), ("block", None, "/")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        classify_urls(page_table(spark, []), rule_table(spark, [*RULES, rule]))
