"""Language-model scores: word counts against plain counting, and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casewise.llm import maxent


def tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\0end"]


def corpus() -> list[tuple[int, str | None]]:
    """Texts in which each word decides the next one."""
    rng = random.Random(14)
    rows: list[tuple[int, str | None]] = []
    for i in range(600):
        at, text = rng.randrange(12), []
        for _ in range(rng.randrange(10, 60)):
            text.append(f"Word{at}")
            at = (at * 5 + 3) % 12 if rng.random() < 0.95 else rng.randrange(12)
        rows.append((i, " ".join(text)))
    return rows + [(600, None), (601, ""), (602, "never seen before"), (603, "Word1 " * 30_000)]


def test_scores_on_held_out_texts(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, -1) for r in rows], "doc_id long, text string, n long")
    found = {r.doc_id: r for r in maxent.score_texts(docs, F.col("doc_id") % 5 != 1).collect()}
    assert len(found) == len(rows) and all(r.n == -1 for r in found.values())
    counts = Counter(w for i, t in rows if i % 5 != 1 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        have = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in have)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(have), sum(w in counts for w in have), n)
        assert found[i].base_score == pytest.approx(base)
        assert math.isfinite(found[i].score) and found[i].score < 0
    held_out = [found[i] for i, _ in rows[:600] if i % 5 == 1]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out), "the words before must help"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    found = maxent.score_texts(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in found) == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert maxent.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_probabilities_against_plain_softmaxes():
    rng = np.random.default_rng(4)
    bias = rng.normal(size=(1 + maxent.ENDING_CLASSES, maxent.CLASSES)).astype(np.float32)
    model = maxent.ClassModel(np.arange(1, maxent.OWN_CLASSES + 1, dtype=np.uint64), bias, rng.normal(size=(50, maxent.CLASSES)).astype(np.float32))
    tokens = maxent.Tokens.of(pa.array(["one two three", None, "two"]))
    first, second, shared = model.choices(tokens)
    want = np.zeros(len(tokens.hashes))
    for choices, at in ((first, range(len(want))), (second, shared)):
        for i, rows, b, taken in zip(at, choices.rows.T, choices.biases, choices.taken, strict=True):
            odds = np.exp(bias[b] + sum(model.weights[r] for r in rows))
            want[i] += np.log(odds[taken] / odds.sum())
    assert model.log_probabilities(tokens) == pytest.approx(want, rel=1e-4)
    before = model.log_probabilities(tokens).sum()
    model.update(tokens, np.zeros(50, np.int64))
    assert model.log_probabilities(tokens).sum() > before, "a step must make what was seen likelier"
