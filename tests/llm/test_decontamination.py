"""Benchmark text in documents against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from casewise.llm import decontamination

WINDOW = 4


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple[int, set[int], list[str]]:
    doc = words(text)
    hit: set[int] = set()
    ids = set()
    for key, item in items:
        have = words(item)
        size = min(WINDOW, len(have))
        windows = {tuple(have[i : i + size]) for i in range(len(have) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i : i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(key)
    return len(doc), hit, sorted(ids - {None})


@pytest.mark.parametrize("automaton_words", [decontamination.AUTOMATON_WORDS, 15])
def test_hits_equal_a_search_for_every_window(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)  # 15: several passes
    rng = random.Random(6)
    vocabulary = ["a", "B", "c3", "ä", "É", "f"]

    def text(most: int) -> str:
        return "".join(w + rng.choice([" ", ", ", "\n", "_"]) for w in rng.choices(vocabulary, k=rng.randrange(most)))

    items = [("i1", "a B"), ("i2", "f f f"), ("i2", "c3 ä f"), (None, "É É a"), ("i3", None), ("i4", "?!"),
             *((f"j{i}", text(12)) for i in range(8))]
    docs = [(i, text(40)) for i in range(150)] + [(150, None), (151, ""), (152, "no such words"), (152, "no such words")]
    rows = decontamination.benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"), window=WINDOW).collect()
    assert len(rows) == len(docs)
    for r in rows:
        hit = {i for a, b in r.hit_spans for i in range(a, b)}
        assert (r.n_words, hit, r.hit_items) == expected(r.text, items), r


def test_benchmark_text_is_cut_and_little_else_changes(spark):
    passage = "the quick brown fox jumps over the lazy dog and runs away"
    around = " ".join(f"word{i}" for i in range(30))
    docs = [(1, f"{around}. The QUICK brown fox, jumps over the lazy dog and runs away! {around}", 5), (2, passage, 6),
            (3, around, 7), (4, None, 8)]
    kept = decontamination.remove_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string, n_words int"),
        spark.createDataFrame([("x", passage)], "item_id string, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, f"{around}. ! {around}", 5), (3, around, 7), (4, None, 8)]
