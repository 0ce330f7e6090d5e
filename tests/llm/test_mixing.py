"""The mix's weights, repeats and order."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from casewise.llm import mixing

TOKENS = {"web": 60_000, "books": 3_000, "code": 900, None: 300}


@pytest.fixture(scope="module")
def docs(spark):
    rows, n = [], 0
    for source, tokens in TOKENS.items():
        for _ in range(tokens // 10):
            rows.append((n, source, "one two three four five six seven eight nine ten", n))
            n += 1
    rows += [(n, "empty", None, n), (n + 1, "empty", " ", n)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, mix_block long").cache()


def weights(exponent: float) -> dict[str | None, float]:
    total = sum(TOKENS.values())
    powers = {s: (n / total) ** exponent for s, n in TOKENS.items()}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def test_exponent_meets_the_limit_closely(spark):
    totals = spark.createDataFrame([(s, n) for s, n in TOKENS.items()], "source string, tokens long")
    budget = sum(TOKENS.values())

    def most_epochs(x: float) -> float:
        return max(w * budget / TOKENS[s] for s, w in weights(x).items())

    x = mixing.mixing_exponent(totals, budget, max_epochs=3)
    assert most_epochs(x) <= 3 + 1e-9 < most_epochs(x - 1e-6) + 1e-4
    x = mixing.mixing_exponent(totals, budget, None, entropy=0.9)
    assert -sum(w * math.log(w) for w in weights(x).values()) == pytest.approx(0.9, abs=1e-5)
    with pytest.raises(ValueError, match="more than"):
        mixing.mixing_exponent(totals, 5 * budget, max_epochs=3)


def test_sources_get_their_share_in_whole_passes(spark, docs):
    budget = sum(TOKENS.values())
    totals = spark.createDataFrame([(s, n) for s, n in TOKENS.items()], "source string, tokens long")
    share = weights(mixing.mixing_exponent(totals, budget))
    mixed = mixing.mix(docs, columns=["doc_id", "source"]).collect()
    taken = Counter((r.source, r.doc_id) for r in mixed)
    passes = defaultdict(set)
    for r in mixed:
        passes[r.source].add((r.doc_id, r.mix_epoch))
        assert 0 <= r.mix_position < 1
    assert sum(map(len, passes.values())) == len(mixed), "a pass takes a document once at most"
    for source, tokens in TOKENS.items():
        target = share[source] * budget
        got = 10 * sum(n for (s, _), n in taken.items() if s == source)
        largest = 10 * max(Counter(r.mix_block for r in mixed if r.source == source and r.mix_epoch == 0).values())
        assert target - largest <= got <= target + 1e-3, source
        whole = math.floor(target / tokens + 1e-9)
        assert {n for (s, _), n in taken.items() if s == source} <= {whole, whole + 1}
    assert "empty" not in passes


def test_a_repeated_run_takes_the_same(docs):
    first, second = (sorted(map(str, mixing.mix(docs, columns=["doc_id"]).collect())) for _ in range(2))
    assert first == second


def test_empty_corpus(docs):
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs.where("source = 'empty'")).count() == 0
