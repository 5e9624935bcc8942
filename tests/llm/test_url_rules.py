"""Url rules against a plain reading of every rule.  All urls and rules are made up for the tests."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import url_rules
from ledgerline.llm.url_rules import Rule, judge_urls

RULES = [Rule("allow", "org"), Rule("block", "a.org", "/es/"), Rule("allow", "a.org", "/es/x"), Rule("block", "a.org", "/en/1"),
         Rule("block", "COM", "/a/long/path/"), Rule("allow", "b.com"), Rule("allow", "c.net", "/same"), Rule("block", "c.net", "/same"),
         Rule("block", "d.net", "")]
URLS = [None, "", "a.org/es/", "http://", "http:///es/", "http://a.org", "http://a.org/es", "http://a.org/es/", "HTTP://x.A.ORG/es/xy?q=/",
        "http://a.org/en/12/", "http://a.org/en/2", "http://ba.org/es/", "http://b.com/a/long/path/1", "http://b.com/a/long/path",
        "http://c.net/same/", "http://d.net", "http://d.net?x", "http://d.net#/", "x://y://d.net/", "http://é.org/É", "http://a.org/\n/es/",
        "http://a.org." + "/es" * 20_000, "http://" + "l." * 5000 + "org/"]


def expected(url: str | None, rules: list[Rule]) -> tuple[str, str, str | None, str]:
    after = url.partition("://")[2] if url else ""
    end = min([after.find(c) for c in "/?#" if c in after], default=len(after))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in after[:end])
    path = after[end:].split("?")[0].split("#")[0]
    fits = [(len(r.host) + len(r.path), len(r.host), r.verdict == "block", r) for r in rules
            if (host == r.host.lower() or host.endswith("." + r.host.lower())) and path.startswith(r.path)]
    rule = max(fits)[3] if fits else None
    return (host, path, rule and rule.host.lower() + rule.path, rule.verdict if rule else "allow")


@pytest.mark.parametrize("at_once", [1_000_000, 2])
def test_longest_rule_decides(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_rules, "TRIE_RULES", at_once)
    draw = random.Random(3)
    made = [f"https://{'.'.join(draw.choices('ab', k=2))}.{draw.choice(['a.org', 'com'])}/" + "/".join(draw.choices(["es", "en", "1", ""], k=3))
            for _ in range(200)]
    urls = URLS + made + made[:5]
    rules = [*RULES, Rule("block", "b.com", "/en/1"), Rule("allow", "b.a.org", "/es")]
    frame = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls)], "page_id int, url string, rule string, host int")
    found = {r["page_id"]: r for r in judge_urls(frame, rules).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        row = found[i]
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected(url, rules), url


def test_tables_and_rules_may_be_empty(spark):
    frame = spark.createDataFrame([("http://a.org/",)], "url string")
    assert judge_urls(frame.limit(0), RULES).count() == 0
    assert judge_urls(frame, [], default="block").first()["verdict"] == "block"


def test_rules_without_host_are_refused(spark):
    with pytest.raises(ValueError, match="host"):
        judge_urls(spark.createDataFrame([("http://a.org/",)], "url string"), [Rule("block", "")])
