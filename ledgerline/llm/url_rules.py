"""Allow and block rules for urls, found in one trie.

A rule's key is its host's labels from the last to the first, then the segments
of its path.  Walking a url's own labels and segments down the trie meets every
rule that fits it, so the cost depends on the url's length and not on the
number of rules.  The longest fitting rule decides, whether it allows or blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Rules in one trie, about 300 MB in each Python worker; more rules are matched in several passes.
TRIE_RULES = 1_000_000
MATCH = "length int, host_length int, rule string, verdict string"


class Rule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class RuleTrie:
    """Nodes are numbers; ``steps`` leads from a node by a label or by a whole segment with its slash."""

    steps: dict[tuple[int, str], int] = field(default_factory=dict)
    #: Rules that end at a node, by the beginning they ask of the url's next segment.
    ends: dict[int, dict[str, Rule]] = field(default_factory=dict)
    longest: int = 0

    def add(self, rule: Rule) -> None:
        """Insert a rule; of rules for the same host and path, one that blocks is kept."""
        node = 0
        *segments, rest = rule.path.split("/")
        for part in [*reversed(rule.host.split(".")), *(f"{s}/" for s in segments)]:
            node = self.steps.setdefault((node, part), len(self.steps) + 1)
        ends = self.ends.setdefault(node, {})
        if rest not in ends or rule.verdict == "block":
            ends[rest] = rule
            self.longest = max(self.longest, len(rest))

    def hosts(self, host: str) -> list[int]:
        """Nodes of ``host`` and of the domains above it that the trie knows."""
        found, node = [], 0
        for label in reversed(host.split(".")):
            node = self.steps.get((node, label), -1)
            if node < 0:
                break
            found.append(node)
        return found

    def fitting(self, node: int, path: str) -> Iterator[Rule]:
        """Rules below the host at ``node`` whose path begins ``path``."""
        start = 0
        while node is not None:
            stop = path.find("/", start) + 1
            ends = self.ends.get(node, {})
            for end in range(start, min(stop or len(path), start + self.longest) + 1) if ends else ():
                if path[start:end] in ends:
                    yield ends[path[start:end]]
            node = self.steps.get((node, path[start:stop])) if stop else None
            start = stop


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host of a url with A-Z in lower case, and its path; both empty for a null url or one without ``://``."""
    start = F.locate("://", url)
    after = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.regexp_extract(after, "^[^/?#]*", 0)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(rows: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``rows`` with the ``host`` and ``path`` of their url, the ``rule`` that decides it and its ``verdict``.

    The rule with the longest host and path together wins, then the one with the longer host;
    hosts are compared without regard to the case of A-Z, paths exactly.  Where no rule fits, also for
    null and empty urls, ``rule`` is null and the verdict is ``default``.  Input
    columns of these four names are replaced; repeated rows are judged alike.
    Rules are configuration held by the caller, and each worker gets at most
    ``TRIE_RULES`` of them at a time.  Further ones take another pass over the stored result."""
    host, path = host_and_path(F.col(url))
    made = ["host", "path", "rule", "verdict"]
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in made]
    rows = rows.select(*kept, host.alias("host"), path.alias("path"), F.lit(None).cast(f"struct<{MATCH}>").alias("_match"))
    for turn, part in enumerate(batched(rules, TRIE_RULES)):
        if turn:
            rows = rows.checkpoint()
        rows = rows.withColumn("_match", F.greatest("_match", matcher(rows, part)("host", "path")))
    return rows.select(*kept, "host", "path", "_match.rule", F.coalesce("_match.verdict", F.lit(default)).alias("verdict"))


def matcher(rows: DataFrame, rules: Sequence[Rule]):
    """A function of host and path columns that gives the longest fitting one of ``rules``, from a broadcast trie."""
    trie = RuleTrie()
    for rule in rules:
        if not rule.host or rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule needs a host and the verdict allow or block: {rule}")
        trie.add(rule._replace(host=rule.host.translate({c: c + 32 for c in range(65, 91)})))
    shared = rows.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf(MATCH)
    def longest(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie, known, found = shared.value, {}, []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
            if host not in known:
                known[host] = trie.hosts(host)
            best = max(((len(r.host) + len(r.path), len(r.host), r.host + r.path, r.verdict)
                        for node in known[host] for r in trie.fitting(node, path)), default=None)
            found.append(best and dict(zip(("length", "host_length", "rule", "verdict"), best, strict=True)))
        return pa.array(found, pa.struct([("length", pa.int32()), ("host_length", pa.int32()),
                                          ("rule", pa.string()), ("verdict", pa.string())]))

    return longest
