"""The tree of conversations against one built from Python dictionaries."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from casewise.llm import conversation_tree as T

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node int, `a.b` int"


def expected(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[:-1] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  sum(len(m) == len(node) + 1 for m in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("size", [T.RANGE, 20])
def test_nodes_equal_those_of_a_tree_in_memory(spark, monkeypatch, size):
    monkeypatch.setattr(T, "RANGE", size)
    rng = random.Random(4)
    texts = ["a b", "a  b", "", "one two\tthree", " x y", "long " * 50]
    conversations = {c: [(rng.choice("uas"), rng.choice(texts[: 1 + c % 6])) for _ in range(rng.randrange(1, 7))] for c in range(-3, 150)}
    conversations |= {c: conversations[7] for c in range(200, 260)}  # copies
    conversations[300] = [("u", "again")] * 400  # longer than a range
    rows = [(c, t, r or None, x or None, 1, 2, 3) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    rows = [(None, 1, "u", "lost", 1, 2, 3), *[(c, None if t == 0 else t, *r) for c, t, *r in rows]]
    silent = spark.createDataFrame([(7,), (-50,), (500,), (None,)], "conv_id long")
    conversations |= {-50: [], 500: []}
    found = [tuple(r) for r in T.conversation_tree(spark.createDataFrame(rows, SCHEMA), silent).collect()]
    want = expected(conversations)
    assert len(found) == len(want) and set(found) == want


def test_no_conversations(spark):
    assert T.conversation_tree(spark.createDataFrame([], SCHEMA)).collect() == []
