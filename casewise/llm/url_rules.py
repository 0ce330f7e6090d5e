"""Allowing and blocking URLs by host and path.

Rules are kept in a trie: first the labels of the host from the last to the
first, then the path, segment by segment. One walk along a URL's labels and
segments meets every rule that fits it, and the most specific decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules are held by every task, so there can be only so many.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """``verdict`` (``allow`` or ``block``) for URLs on ``host`` and its
    subdomains whose path starts with ``path``, in the middle of a segment too."""

    verdict: str
    host: str
    path: str


class _Node:
    __slots__ = ("children", "open_ended", "paths")

    def __init__(self) -> None:
        self.children: dict[str, _Node] = {}
        self.paths: _Node | None = None  # of a host: where its rules' paths begin
        #: last parts of paths, which a segment need only start with
        self.open_ended: list[tuple[str, Rule]] = []


class RuleTrie:
    """Finds the most specific rule for a host and path: the one with the longest
    text, then the one with the longer host; of equal rules the first given."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for n, rule in enumerate(rules):
            if n >= MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} rules")
            if rule.verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {rule.verdict!r}")
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.children.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = node.children.setdefault(segment, _Node())
            node.open_ended.append((last, rule))

    def find(self, host: str, path: str) -> Rule | None:
        best: Rule | None = None
        size = (-1, -1)
        node: _Node | None = self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            at = node.paths
            for segment in segments:
                if at is None:
                    break
                for start, rule in at.open_ended:
                    if segment.startswith(start) and (got := (len(rule.host) + len(rule.path), len(rule.host))) > size:
                        best, size = rule, got
                at = at.children.get(segment)
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the rule that
    decided, NULL without one) and ``verdict`` (``default`` without a rule).

    The host is what follows the first ``://`` up to the path, query or fragment,
    with ASCII letters lower-cased; the path ends before the query or fragment.
    Both are empty for a missing URL or one without ``://``. Columns with the
    names of the results are replaced.
    """
    results = ("host", "path", "rule", "verdict")
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    kept = [c for c in pages.columns if c not in results]
    parts = pages.select(*kept, F.translate(after, upper, lower).alias("host"), path.alias("path"))
    trie = parts.sparkSession.sparkContext.broadcast(list(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = RuleTrie(trie.value).find
        for batch in batches:
            found = [find(h, p) for h, p in zip(*(c.to_pylist() for c in batch.columns[-2:]), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else default for r in found], pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])

    return parts.mapInArrow(run, parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("").alias("verdict")).schema)
