"""URL verdicts against a comparison with every rule."""

from __future__ import annotations

import random
import re

import pytest

from casewise.llm.url_rules import Rule, RuleTrie, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"), Rule("block", "a.com", "")]


def expected(host: str, path: str) -> Rule | None:
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)


def test_the_longest_fitting_rule_decides(spark):
    rng = random.Random(12)
    urls: list[str | None] = [None, "", "example.org/es/", "http://", "://ORG/", "https://Example.ORG/en/1?x#y", "a://b://c.com/de/",
                              "http://xorg/", "http://.org/", "http://org", "http://a.com\n/de/x"]
    for _ in range(600):
        host = ".".join(rng.choices(["example", "org", "com", "a", "EN"], k=rng.randrange(1, 4)))
        urls.append("http://" + host + rng.choice(["", "/", "?", "#"]) + "/".join(rng.choices(["es", "en", "1", "12", "de", "fr", ""], k=3)))
    rows = judge_urls(spark.createDataFrame([(u, "old") for u in urls], "url string, host string"), RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (re.sub("[A-Z]", lambda x: x[0].lower(), m[1]), m[2]) if m else ("", "")
        rule = expected(host, path)
        assert (r.host, r.path, r.rule, r.verdict) == (
            host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"), r.url


def test_rules_are_checked():
    with pytest.raises(ValueError, match="verdict"):
        RuleTrie([Rule("maybe", "org", "/")])
    assert RuleTrie([]).find("org", "/") is None


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
