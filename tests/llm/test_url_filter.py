"""Test the URL rule trie against a linear scan of all rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftwise.llm.queries import URL_RULES
from shiftwise.llm.url_filter import Rule, RuleTrie, judge_urls
from tests.llm import corpora

HOSTS = st.text("ab.", max_size=5)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/".__add__)
RULES = st.builds(Rule, st.sampled_from(["allow", "block"]), HOSTS.filter(len), PATHS)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(RULES, max_size=25), HOSTS, PATHS)
def test_trie_returns_highest_precedence_match(rules, host, path):
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).longest_match(host, path) == max(
        matches, key=Rule.precedence, default=None
    )


def test_parses_and_classifies_edge_case_urls(spark):
    long_path = "/fr/" + "x/" * 200_000
    cases = {
        "https://WWW.Example.COM/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "block"),
        "a?b://É.net/es/\n://c": ("É.net", "/es/\n://c", "net/es/", "block"),
        f"://net{long_path}": ("net", long_path, "net/fr/", "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    ids = [*range(len(cases) - 2), 0, None]
    pages = spark.createDataFrame(
        [(*row, "x") for row in zip(ids, cases)],
        "page_id long, url string, host string",
    )
    actual = judge_urls(pages, map(Rule.parse, URL_RULES), default="block")
    expected = [(page_id, *result) for page_id, result in zip(ids, cases.values())]
    assert corpora.sort_rows(actual.collect()) == corpora.sort_rows(expected)
    assert judge_urls(pages.limit(0), []).collect() == []


def test_block_takes_precedence_on_ties_and_invalid_rule_lists_raise():
    rules = [Rule.parse("block A.org/x"), Rule.parse("allow a.org/x")]
    assert RuleTrie(rules).longest_match("a.org", "/xy").verdict == "block"
    with pytest.raises(ValueError, match="too many"):
        RuleTrie(rules, max_rules=1)
    with pytest.raises(ValueError, match="Not a rule"):
        RuleTrie([Rule.parse("permit a.org/")])
