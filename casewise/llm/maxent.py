"""Scoring texts with a maximum-entropy language model.

The probability of a word has three factors: that of its class, given the words
before it, that of its part of the class, given the class and the words before it,
and its share of all words in this part. The most frequent words are classes of
their own; other words share a class by their ending, and each of these classes
has ``PARTS`` parts by the words' hashes. The first two factors are softmaxes with
features for the previous word, the previous two, and the second and third word
back (skips). The features are hashed to weight rows, whose number grows with the
cube root of the training tokens.

The weights are trained by stochastic gradient descent: each task updates its own
copy with its documents, the copies are averaged, and the next round goes on from
there. A task takes more documents the more rows there are, so all copies together
stay in proportion to the texts.

Counts of all words are kept in a table. Those with at least the share
``FREQUENT`` of all tokens, which bounds their number, are known to every task;
the rest are joined to the documents that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm import words as W
from casewise.llm.packing import columns_of, packed
from casewise.session import reliable_checkpoint

FREQUENT = 1e-6
#: Classes of one word each, the end of a text among them, and classes of words with like endings.
OWN_CLASSES = 32
ENDING_CLASSES = 32
CLASSES = OWN_CLASSES + ENDING_CLASSES
#: Parts of each class of words with like endings; both softmaxes have as many outcomes.
PARTS = CLASSES
#: Weight rows for each unit of the training tokens' cube root.
ROWS = 256
#: Tokens that a task learns from, for each weight row.
TOKENS_PER_ROW = 32
ROUNDS = 2
RATE = 1.0
#: Tokens scored at once, and tokens between two updates of the weights.
SCORED = 2048
UPDATED = 512

#: The end of a text, as a word, and what stands before its first.
END = np.uint64(1)
_BEFORE = np.uint64(2)
_PART_SHIFT = 20
_SALTS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


@dataclass
class Tokens:
    """Words of some texts, each text followed by its end."""

    hashes: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        found = W.find_words(texts, W.SPACED)
        n = len(found.offsets) - 1
        hashes = np.full(len(found.starts) + n, END, np.uint64)
        endings = np.zeros(len(hashes), np.uint8)
        offsets = found.offsets + np.arange(n + 1)
        word = np.ones(len(hashes), bool)
        word[offsets[1:] - 1] = False
        hashes[word] = found.hashes()
        last = found.data[found.ends - 1].astype(np.uint32)
        before = np.where(found.ends - found.starts > 1, found.data[found.ends - 2], 0).astype(np.uint32)
        endings[word] = (last * 40503 + before * 9973 >> 4) % ENDING_CLASSES
        return cls(hashes, endings, offsets)

    def features(self) -> np.ndarray:
        """A 64-bit hash for each feature of each token."""
        def back(n: int) -> np.ndarray:
            out = np.full(len(self.hashes), _BEFORE)
            out[n:] = self.hashes[:-n]
            for i in range(n):
                at = self.offsets[:-1] + i
                out[at[at < self.offsets[1:]]] = _BEFORE
            return out

        one, two, three = back(1), back(2), back(3)
        rows = [one, one * _SALTS[0] + two, two, three]
        return np.stack([x ^ s for x, s in zip(rows, _SALTS, strict=True)])


@dataclass
class Choices:
    """Choices of one of ``CLASSES`` outcomes: the weight rows of each one's features,
    the row of its bias, and the outcome taken."""

    rows: np.ndarray
    biases: np.ndarray
    taken: np.ndarray


@dataclass
class ClassModel:
    """Classes of words and the weights of the softmaxes over classes and their parts."""

    own: np.ndarray  # hashes of the words that are classes, by class
    bias: np.ndarray  # of the classes, then of the parts of each ending's class
    weights: np.ndarray

    def classes(self, tokens: Tokens) -> np.ndarray:
        index = W.HashIndex(self.own)
        order = np.argsort(self.own)
        at = index.find(tokens.hashes)
        return np.where(at >= 0, order[at], OWN_CLASSES + tokens.endings.astype(np.int64))

    def choices(self, tokens: Tokens) -> tuple[Choices, Choices, np.ndarray]:
        """The choice of each token's class, that of its part for those in classes with
        parts, and where these tokens are."""
        features, classes = tokens.features(), self.classes(tokens)
        shared = np.flatnonzero(classes >= OWN_CLASSES)
        endings = classes[shared] - OWN_CLASSES
        within = features[:, shared] + (endings.astype(np.uint64) + np.uint64(1)) * _SALTS[1]
        return (Choices(self._rows(features), np.zeros(len(classes), np.int64), classes),
                Choices(self._rows(within), endings + 1, part_of(tokens.hashes[shared])), shared)

    def _rows(self, features: np.ndarray) -> np.ndarray:
        half = np.uint64(32)
        return ((features * _SALTS[0] >> half) * np.uint64(len(self.weights)) >> half).astype(np.int64)

    def odds(self, rows: np.ndarray, biases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For choices with these rows, the odds of every outcome and their sum."""
        x = self.bias.take(biases, axis=0)
        for r in rows:
            x += self.weights.take(r, axis=0)
        np.minimum(x, 60, out=x)
        np.exp(x, out=x)
        return x, x @ np.ones(CLASSES, np.float32)

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Natural logarithm of the probability of each token's class and part."""
        first, second, shared = self.choices(tokens)
        out = self._log_taken(first)
        out[shared] += self._log_taken(second)
        return out

    def _log_taken(self, choices: Choices) -> np.ndarray:
        out = np.empty(len(choices.taken), np.float64)
        for a in range(0, len(out), SCORED):
            odds, total = self.odds(choices.rows[:, a : a + SCORED], choices.biases[a : a + SCORED])
            out[a : a + SCORED] = odds[np.arange(len(odds)), choices.taken[a : a + SCORED]] / total
        return np.log(np.maximum(out, 1e-30))

    def update(self, tokens: Tokens, seen: np.ndarray) -> None:
        """Gradient steps for ``tokens``. ``seen`` counts the gradients that each weight
        row has had; its steps shrink with their root. Gradients of a batch that meet in
        a row are added up, over the root of their number."""
        flat, outcomes = self.weights.reshape(-1), np.arange(CLASSES)
        for choices in self.choices(tokens)[:2]:
            for a in range(0, len(choices.taken), UPDATED):
                rows, taken = choices.rows[:, a : a + UPDATED], choices.taken[a : a + UPDATED]
                gradient, total = self.odds(rows, choices.biases[a : a + UPDATED])
                gradient /= total[:, None]
                gradient[np.arange(len(taken)), taken] -= 1
                before = seen.take(rows)
                np.add.at(seen, rows.ravel(), 1)
                after = seen.take(rows)
                rate = (RATE / np.sqrt((after - before) * after)).astype(np.float32)
                for r, one, n in zip(rows, rate, after - before, strict=True):
                    step = gradient * one[:, None]
                    alone, met = np.flatnonzero(n == 1), np.flatnonzero(n > 1)
                    row = r[alone]
                    self.weights[row] = self.weights.take(row, axis=0) - step.take(alone, axis=0)
                    np.subtract.at(flat, (r[met, None] * CLASSES + outcomes).ravel(), step.take(met, axis=0).ravel())


def part_of(hashes: np.ndarray) -> np.ndarray:
    """The part of its class that each word belongs to."""
    return (hashes >> np.uint64(_PART_SHIFT)).astype(np.int64) % PARTS


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts of the only column, ends of texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, endings = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
        waiting: list[tuple] = []

        def merged() -> tuple:
            every = [(words, counts, endings), *waiting]
            w, c, e = (np.concatenate(x) for x in zip(*every, strict=True))
            unique, first, where = np.unique(w, return_index=True, return_inverse=True)
            return unique, np.bincount(where, c, len(unique)).astype(np.int64), e[first]

        for part in W.slices(batches, "text"):
            tokens = Tokens.of(part.column(0))
            unique, first, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
            waiting.append((unique, n, tokens.endings[first]))
            if sum(len(x[0]) for x in waiting) > max(1_000_000, len(words)):
                words, counts, endings = merged()
                waiting = []
        words, counts, endings = merged()
        for a in range(0, len(words), 100_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[a : a + 100_000].view(np.int64)), pa.array(endings[a : a + 100_000].astype(np.int32)),
                 pa.array(counts[a : a + 100_000])], names=["word", "ending", "n"])

    return texts.mapInArrow(run, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def train(texts: DataFrame, model: ClassModel, tokens: int, rounds: int = ROUNDS) -> ClassModel:
    """``model`` with weights learned from all texts of the column ``text``, which have
    so many ``tokens``; each round takes the rows with its number in the column ``round``."""
    sc = texts.sparkSession.sparkContext
    tasks = -(-tokens // (rounds * TOKENS_PER_ROW * len(model.weights))) or 1
    for n in range(rounds):
        start = sc.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own = ClassModel(start.value.own, start.value.bias, start.value.weights.copy())
            seen = np.zeros(len(own.weights), np.int64)
            for part in W.slices(batches, "text"):
                own.update(Tokens.of(part.column(0)), seen)
            used = np.flatnonzero(seen)
            if len(used):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(seen[used]), pa.array([own.weights[i].tobytes() for i in used], pa.binary())],
                    names=["bucket", "n", "weights"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for bucket, n, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    total = sums.setdefault(bucket, [0, 0.0])
                    total[0] += n
                    total[1] = total[1] + n * np.frombuffer(weights, np.float32).astype(np.float64)
            yield pa.RecordBatch.from_pydict(
                {"bucket": list(sums), "weights": [(w / n).astype(np.float32).tobytes() for n, w in sums.values()]},
                schema=pa.schema([("bucket", pa.int64()), ("weights", pa.binary())]))

        rows = (texts.where(F.col("round") == n).select("text").coalesce(tasks).mapInArrow(run, "bucket long, n long, weights binary")
                .repartition("bucket").mapInArrow(average, "bucket long, weights binary").collect())  # the model
        weights = model.weights.copy()
        for bucket, values in rows:
            weights[bucket] = np.frombuffer(values, np.float32)
        model = ClassModel(model.own, model.bias, weights)
    return model


def score_texts(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without its text, with scores by a model of the rows where ``learn`` holds.

    Adds ``n_tokens``, ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (by word counts alone) and ``score``, both as log10 of the
    text's probability. Every text has one end, which counts as a token; a missing
    text is empty. Repeated rows each get their scores. With nothing to learn
    from, all words are unknown. Columns with the names of the results are replaced.
    """
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64(F.col(doc_id), F.lit("round")), F.lit(ROUNDS)).cast("int")
    texts = docs.where(learn).select(F.col(text).alias("text"), part.alias("round"))
    counts = reliable_checkpoint(count_words(texts.select("text")))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = counts.where(F.col("n") >= F.lit(max(1.0, n * FREQUENT)))
    table = common.toArrow()  # at most 1 / FREQUENT rows
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, word_counts, endings = words[order], table["n"].to_numpy()[order], table["ending"].to_numpy()[order]
    top = [i for i in np.lexsort((words, -word_counts)) if words[i] != END][: OWN_CLASSES - 1]
    own = np.concatenate([np.array([END]), words[top]])
    # sums of counts plus a half within each part of the ending's classes, one unseen word included
    sums = np.full((ENDING_CLASSES, PARTS), 0.5)
    part = F.pmod(F.shiftright("word", _PART_SHIFT), F.lit(PARTS)).cast("int")
    for ending, at, total in counts.groupBy("ending", part).agg(F.sum(F.col("n") + 0.5)).collect():
        sums[ending, at] += total
    is_own = np.isin(words, own)
    np.subtract.at(sums, (endings[is_own], part_of(words[is_own])), word_counts[is_own] + 0.5)
    sums = np.maximum(sums, 0.5)
    own_counts = dict(zip(words.tolist(), word_counts.tolist(), strict=True))
    sizes = np.concatenate([[own_counts.get(int(w), 0) + 0.5 for w in own], np.full(OWN_CLASSES - len(own), 1e-9), sums.sum(axis=1)])
    own = np.concatenate([own, np.arange(3, 3 + OWN_CLASSES - len(own), dtype=np.uint64)])  # classes without a word
    bias = np.log(np.vstack([sizes, sums]))
    bias -= np.log(np.exp(bias).sum(axis=1, keepdims=True))
    weights = np.zeros((int(ROWS * max(n, 1) ** (1 / 3)), CLASSES), np.float32)
    model = train(texts, ClassModel(own, bias.astype(np.float32), weights), n)
    shared = spark.sparkContext.broadcast((model, words, np.log10(word_counts + 0.5), np.log10(sums)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, logs, part_logs = shared.value
        index = W.HashIndex(words)
        for part in W.slices(batches, "text"):
            tokens = Tokens.of(part.column(1))
            at = index.find(tokens.hashes)
            known = at >= 0
            counted = np.zeros(len(at))
            counted[known] = logs[at[known]]
            classes = model.classes(tokens)
            within = np.where(
                classes < OWN_CLASSES, 0.0, counted - part_logs[np.maximum(classes - OWN_CLASSES, 0), part_of(tokens.hashes)])
            inside = within + model.log_probabilities(tokens) / np.log(10)
            first = tokens.offsets[:-1]
            rare_before = np.concatenate(([0], np.cumsum(~known)))[tokens.offsets]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(tokens.offsets)), pa.array(np.add.reduceat(known.astype(np.int64), first)),
                 pa.array(np.add.reduceat(counted, first)), pa.array(np.add.reduceat(inside, first)),
                 pa.ListArray.from_arrays(pa.array(rare_before.astype(np.int32)), pa.array(tokens.hashes[~known].view(np.int64)))],
                names=["doc", "n_tokens", "n_common", "common", "inside", "rare"])

    rows = packed(docs, text)
    schema = rows.drop("text").select(
        "doc", *[F.lit(None).cast(t).alias(c) for c, t in
                 [("n_tokens", "long"), ("n_common", "long"), ("common", "double"), ("inside", "double"), ("rare", "array<long>")]]).schema
    # written once, so that a row keeps its number
    scored = reliable_checkpoint(rows.mapInArrow(run, schema)).withColumn("row", F.monotonically_increasing_id())
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.where(F.col("n") < F.lit(max(1.0, n * FREQUENT))).select("word", "n"), "word", "left")
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"), F.count("n").alias("n_rare")))
    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        *columns_of(docs, None, (text, *results)), "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("common") + rare_log - F.col("n_tokens") * F.log10(F.lit(n + 0.5 * (v + 1)))).alias("base_score"),
        (F.col("inside") + rare_log).alias("score"))
