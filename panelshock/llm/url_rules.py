"""URL filter: host rules first, then pattern rules found through an index.

Running every pattern on every URL costs time in proportion to the number of
rules. Here each pattern is filed under one of its literal tokens, the one that
is rarest in the URLs at hand. A URL fetches the patterns filed under its own
tokens, and only those run as regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelshock.llm.texts import map_columns

TOKEN = re.compile("[a-z0-9]+")


class HostRule(NamedTuple):
    """Allows or blocks a host, its subdomains and the paths that start alike."""

    verdict: str
    host: str
    path: str


HOST_RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)

#: Patterns of unwanted URLs. ``*`` stands for any characters; other ends of a
#: pattern fall on ends of a token, a run of letters and digits.
BLOCK_PATTERNS = (
    "casino-*",
    "*-casino",
    "free-bets",
    "sports-bets",
    "online-poker",
    "cheap-pills",
    "cheap-meds",
    "buy-viagra",
    "spam-farm",
    "link-farm",
    "ads-track",
    "ad-tracker",
    "track-ads",
    "adult-*",
    "payday-loans",
)


class UrlIndex:
    """Pattern rules by their rarest literal token."""

    def __init__(self, patterns: tuple[str, ...], frequency: dict[str, int]) -> None:
        self.by_token: dict[str, list[tuple[str, re.Pattern]]] = defaultdict(list)
        for pattern in patterns:
            token = min(whole_tokens(pattern), key=lambda t: (frequency.get(t, 0), t))
            body = ".*".join(map(re.escape, pattern.strip("*").split("*")))
            before = "" if pattern.startswith("*") else "(?<![a-z0-9])"
            behind = "" if pattern.endswith("*") else "(?![a-z0-9])"
            self.by_token[token].append((pattern, re.compile(before + body + behind)))

    def match(self, url: str) -> str | None:
        """The first pattern, in alphabetical order, that the lower-cased URL holds."""
        fetched = [rule for token in set(TOKEN.findall(url)) for rule in self.by_token.get(token, ())]
        return min((pattern for pattern, expression in fetched if expression.search(url)), default=None)


def whole_tokens(pattern: str) -> list[str]:
    """Tokens that every matching URL holds in full: those that touch no ``*``."""
    tokens = [m.group() for m in TOKEN.finditer(pattern) if "*" not in (pattern[m.start() - 1 : m.start()], pattern[m.end() : m.end() + 1])]
    if not tokens:
        raise ValueError(f"the pattern {pattern!r} has no literal token to be found by")
    return tokens


def token_frequency(urls: DataFrame, url_col: str, patterns: tuple[str, ...]) -> dict[str, int]:
    """How many URLs hold each token of the patterns; one number per token."""
    wanted = sorted({token for pattern in patterns for token in whole_tokens(pattern)})
    held = F.array_intersect(F.split(F.lower(F.col(url_col)), "[^a-z0-9]+"), F.array(*map(F.lit, wanted)))
    return {row[0]: row[1] for row in urls.select(F.explode(held).alias("token")).groupBy("token").count().collect()}


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path. The host follows the first ``://``; its A-Z are lower-cased.
    NULL and texts without ``://`` have neither."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def host_rule(host: str, path: str, rules: dict[str, list[HostRule]]) -> HostRule | None:
    """The longest rule that fits the host or a parent of it, and the path."""
    labels = host.split(".")
    parents = (".".join(labels[i:]) for i in range(len(labels)))
    fitting = (rule for parent in parents for rule in rules.get(parent, ()) if path.startswith(rule.path))
    return max(fitting, key=lambda rule: len(rule.host) + len(rule.path), default=None)


def judge_urls(
    urls: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    host_rules: tuple[HostRule, ...] = HOST_RULES,
    patterns: tuple[str, ...] = BLOCK_PATTERNS,
) -> DataFrame:
    """One verdict per row: (id, host, path, rule, verdict, pattern).

    A host rule decides where one fits, and is named in ``rule``. Otherwise a
    pattern that fits blocks and is named in ``pattern``, and all other URLs,
    empty and NULL ones included, are allowed. The rules are sent to every task, so
    their number should stay in the thousands.
    """
    index = UrlIndex(patterns, token_frequency(urls, url_col, patterns)) if patterns else None
    by_host: dict[str, list[HostRule]] = defaultdict(list)
    for rule in host_rules:
        by_host[rule.host].append(rule)

    def judge(batch: pa.RecordBatch) -> dict[str, object]:
        hosts, paths, names, verdicts, found = [], [], [], [], []
        for url in batch.column("url").to_pylist():
            host, path = split_url(url)
            rule = host_rule(host, path, by_host)
            pattern = index.match(url.lower()) if rule is None and index and url is not None else None
            hosts.append(host)
            paths.append(path)
            names.append(rule and rule.host + rule.path)
            verdicts.append(rule.verdict if rule else "block" if pattern else "allow")
            found.append(pattern)
        text = pa.string()
        return {
            "id": batch.column("id"), "host": pa.array(hosts, text), "path": pa.array(paths, text),
            "rule": pa.array(names, text), "verdict": pa.array(verdicts, text), "pattern": pa.array(found, text),
        }

    source = urls.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, host string, path string, rule string, verdict string, pattern string"
    return map_columns(source, schema, judge).withColumnRenamed("id", id_col)
