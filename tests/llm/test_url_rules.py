import pytest

from panelshock.llm.url_rules import BLOCK_PATTERNS, UrlIndex, judge_urls, whole_tokens
from tests.llm.rows import random_texts

CASES = {
    "http://a.net/en/1": ("a.net", "/en/1", "net/", "block"),
    "https://m.Example.NET/en/1?x#y": ("m.example.net", "/en/1", "example.net/en/", "allow"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://www.example.com/de/5": ("www.example.com", "/de/5", "example.com/de/", "block"),
    "http://notexample.com/de/5": ("notexample.com", "/de/5", None, "allow"),
    "http://casino-win.example.org/fr/1": ("casino-win.example.org", "/fr/1", "org/fr/", "allow"),
    "http://casino-win.example.org/en/1": ("casino-win.example.org", "/en/1", None, "block"),
    "http://x.net?q=/": ("x.net", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    "casino-win.example.com/en/1": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_host_rules_and_patterns(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(CASES)], "page_id bigint, url string, host string")
    rows = judge_urls(pages).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(CASES.values())
    assert judge_urls(pages.where("false")).count() == 0


def test_index_finds_what_running_all_patterns_finds():
    index = UrlIndex(BLOCK_PATTERNS, {"free": 9})
    rules = [rule for filed in index.by_token.values() for rule in filed]
    assert len(rules) == len(BLOCK_PATTERNS)
    for url in random_texts(["casino", "-", "free", "bets", ".", "/", "adult", "x", "cheap-pills", "spam", "farm"], 3000, 9, seed=1):
        assert index.match(url) == min((name for name, expression in rules if expression.search(url)), default=None)


def test_pattern_without_a_whole_token_is_refused():
    assert whole_tokens("a-*b.c") == ["a", "c"]
    with pytest.raises(ValueError):
        whole_tokens("*bet*")
