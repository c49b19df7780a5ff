"""URL allowlist and blocklist matching using a broadcast trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.batches import Batches, map_batches
from shiftwise.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"

# Maximum number of rules to broadcast; a trie of this size takes about 400 MB in a Python worker.
MAX_RULES = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, line: str) -> Rule:
        """Read a rule written like ``block example.com/en/``."""
        verdict, pattern = line.split()
        host, slash, path = pattern.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def pattern(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that ranks by pattern length, then host length, then block over allow."""
        return len(self.host) + len(self.path), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    # Rules ending at this node, keyed by the partial path segment after their last slash.
    rules: dict[str, Rule] = field(default_factory=dict)


class RuleTrie:
    """A trie of rules indexed by reversed host labels, then by complete path segments.

    Path segments keep their trailing slash, which host labels never have, so both edge types can share one trie.
    """

    def __init__(self, rules: Iterable[Rule], max_rules: int = MAX_RULES):
        self._root = _TrieNode()
        for count, rule in enumerate(rules, start=1):
            if count > max_rules:
                raise ValueError(
                    f"More than {max_rules} rules are too many to broadcast"
                )
            if (
                rule.verdict not in (ALLOW, BLOCK)
                or not rule.host
                or rule.path[:1] not in ("", "/")
            ):
                raise ValueError(f"Not a rule: {rule}")
            self._add(rule._replace(host=rule.host.encode().lower().decode()))

    def _add(self, rule: Rule) -> None:
        *full_segments, partial_segment = rule.path.split("/")
        node = self._root
        for edge in [
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in full_segments),
        ]:
            node = node.children.setdefault(edge, _TrieNode())
        node.rules[partial_segment] = max(
            rule, node.rules.get(partial_segment, rule), key=Rule.precedence
        )

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        return max(
            self._fitting(host, path.split("/")), key=Rule.precedence, default=None
        )

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Rule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            node = host_node = host_node.children.get(label)
            if host_node is None:
                return
            for segment in segments:
                yield from _rules_for_prefixes(node.rules, segment)
                node = node.children.get(f"{segment}/")
                if node is None:
                    break


def _rules_for_prefixes(rules: dict[str, Rule], segment: str) -> list[Rule]:
    if len(rules) <= len(segment):
        return [rule for prefix, rule in rules.items() if segment.startswith(prefix)]
    return [
        rules[segment[:end]]
        for end in range(len(segment) + 1)
        if segment[:end] in rules
    ]


def host_and_path(url: Column) -> list[Column]:
    """Extract a URL's ``host`` (after the first ``://``, ASCII-lowercased) and ``path`` (up to ``?`` or ``#``)."""
    url = F.make_valid_utf8(F.coalesce(url, F.lit("")))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def judge_urls(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``, without a shuffle.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has
    an empty host and path and matches no rule. Ports and usernames count as part of the host. Multiple matches
    are resolved by ``Rule.precedence``. Each row is evaluated independently, regardless of its ID. Other columns
    are ignored, and empty input produces an empty result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW!r} or {BLOCK!r}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def apply_rules(batches: Batches) -> Iterator[list]:
        for batch in batches:
            matches = list(
                map(
                    trie.value.longest_match,
                    batch["host"].to_pylist(),
                    batch["path"].to_pylist(),
                )
            )
            patterns = [rule and rule.pattern for rule in matches]
            yield [
                *batch.columns,
                patterns,
                [rule.verdict if rule else default for rule in matches],
            ]

    parsed_urls = pages.select("page_id", *host_and_path(F.col("url")))
    return map_batches(
        parsed_urls,
        apply_rules,
        "page_id long, host string, path string, rule string, verdict string",
    )
