"""Finding and removing benchmark text in training documents.

All benchmark items go into one generalised suffix automaton over words, which
accepts every run of words of every item. A document's words are streamed
through it, which gives at each word the longest run ending there that some
item contains. A run of ``WINDOW_WORDS`` words is a hit, as is the whole text
of an item that is shorter.

Words that no item has, and neighbouring words that no item has side by side,
end every match, so they are found for whole batches at once and only the
stretches between them are streamed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewise.llm import words as W
from casewise.llm.packing import columns_of, packed
from casewise.session import reliable_checkpoint

WINDOW_WORDS = 10
#: One automaton holds so many item words (or one longer item); further items get further passes.
AUTOMATON_WORDS = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """Suffix automaton of several sequences: ``step`` follows a stream of symbols."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            last = 0
            for symbol in sequence:
                last = self._extend(last, symbol)

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        self.link[state] = new = len(self.next) - 1
        return new

    def _redirect(self, state: int, symbol: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(symbol) == old:
            self.next[state][symbol] = new
            state = self.link[state]

    def _extend(self, last: int, symbol: int) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            new = self._copy(known, self.length[last] + 1)
            self._redirect(last, symbol, known, new)
            return new
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        made, state = len(self.next) - 1, last
        while state >= 0 and symbol not in self.next[state]:
            self.next[state][symbol] = made
            state = self.link[state]
        if state >= 0:
            known = self.next[state][symbol]
            if self.length[known] != self.length[state] + 1:
                new = self._copy(known, self.length[state] + 1)
                self._redirect(state, symbol, known, new)
                known = new
            self.link[made] = known
        return made

    def step(self, state: int, matched: int, symbol: int) -> tuple[int, int]:
        """The state and the length of the longest match after one more symbol."""
        while state and symbol not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        to = self.next[state].get(symbol)
        return (0, 0) if to is None else (to, matched + 1)


class BenchmarkIndex:
    """Items of a benchmark, ready to be looked for. Built anew in each worker."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.items = items
        self.window = window

    def __getstate__(self) -> tuple:
        return self.items, self.window

    def __setstate__(self, state: tuple) -> None:
        self.items, self.window = state

    @cached_property
    def _words(self) -> tuple[W.HashIndex, list[np.ndarray]]:
        found = W.find_words(pa.array([text for _, text in self.items], pa.large_string()), W.ALPHANUMERIC)
        hashes = found.hashes()
        index = W.HashIndex(np.unique(hashes))
        return index, np.split(index.find(hashes).astype(np.int64), found.offsets[1:-1])

    @cached_property
    def _pairs(self) -> W.HashIndex:
        codes = [self._pair(x[:-1], x[1:]) for x in self._words[1]]
        return W.HashIndex(np.unique(np.concatenate([*codes, np.zeros(0, np.uint64)])))

    def _pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.uint64) * np.uint64(len(self._words[0].keys)) + b.astype(np.uint64)) * _MIX

    @cached_property
    def _automaton(self) -> tuple:
        """The automaton; by state, the state of just the last ``window`` words of
        a longer match; by such a state, the items that have these words; by
        state, the short items that are its longest run; by state, the nearest
        state for an end of its run that is a short item, 0 if there is none."""
        sequences = [x.tolist() for x in self._words[1]]
        automaton = SuffixAutomaton(sequences)
        link, length = automaton.link, automaton.length
        by_length = sorted(range(1, len(length)), key=length.__getitem__)
        at_window = list(range(len(length)))
        for state in by_length:
            if length[link[state]] >= self.window:
                at_window[state] = at_window[link[state]]
        windows: dict[int, set[int]] = {}
        whole: dict[int, list[int]] = {}
        for item, sequence in enumerate(sequences):
            state = matched = 0
            for symbol in sequence:
                state, matched = automaton.step(state, matched, symbol)
                if matched >= self.window:
                    windows.setdefault(at_window[state], set()).add(item)
            if 0 < len(sequence) < self.window:
                whole.setdefault(state, []).append(item)
        short = [0] * len(length)
        for state in by_length if whole else ():
            short[state] = state if state in whole else short[link[state]]
        return automaton, at_window, windows, whole, short

    @cached_property
    def shortest(self) -> int:
        return min([self.window, *(len(x) for x in self._words[1] if len(x))])

    def search(self, found: W.Words) -> tuple[np.ndarray, dict[int, set[int]]]:
        """Which words are hit, and for each text with hits the items they are from."""
        hit = np.zeros(len(found.starts) + 1, np.int64)
        items: dict[int, set[int]] = {}
        index, sequences = self._words
        if len(found.starts) and any(len(x) for x in sequences):
            ids = index.find(found.hashes()).astype(np.int64)
            known = ids >= 0
            joined = np.zeros(len(ids) + 1, bool)  # word i - 1 and word i can be in one match
            both = np.flatnonzero(known[:-1] & known[1:])
            joined[both[self._pairs.find(self._pair(ids[both], ids[both + 1])) >= 0] + 1] = True
            joined[found.offsets] = False
            starts = np.flatnonzero(known & ~joined[:-1])
            ends = np.flatnonzero(known & ~joined[1:]) + 1
            long_enough = ends - starts >= self.shortest
            for a, b in zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
                got = self._stream(ids[a:b].tolist(), a, hit)
                if got:
                    items.setdefault(int(np.searchsorted(found.offsets, a, "right")) - 1, set()).update(got)
        return np.cumsum(hit[:-1]) > 0, items

    def _stream(self, ids: list[int], at: int, hit: np.ndarray) -> set[int]:
        automaton, at_window, windows, whole, short = self._automaton
        state = matched = 0
        got: set[int] = set()
        for i, symbol in enumerate(ids, at + 1):
            state, matched = automaton.step(state, matched, symbol)
            if matched >= self.window:
                hit[i - self.window] += 1
                hit[i] -= 1
                got |= windows[at_window[state]]
            if whole:
                up = short[state if matched == automaton.length[state] else automaton.link[state]]
                while up:
                    hit[i - automaton.length[up]] += 1
                    hit[i] -= 1
                    got.update(whole[up])
                    up = short[automaton.link[up]]
        return got


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[BenchmarkIndex]:
    """The items in portions of bounded size."""
    block: list[tuple[str | None, str]] = []
    size = 0
    for key, value in benchmark.select(F.col(item_id).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        n = len(W.find_words(pa.array([value]), W.ALPHANUMERIC).starts)
        if block and size + n > AUTOMATON_WORDS:
            yield BenchmarkIndex(block, window)
            block, size = [], 0
        block.append((key, value))
        size += n
    yield BenchmarkIndex(block, window)


_HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
])


def _merged(old: list | None, new: list) -> list:
    out: list = []
    for a, b in sorted([*(old or []), *new]):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (disjoint [first, end) word
    positions that benchmark text covers) and ``hit_items`` (ids, as strings, of
    the items found, each once; an item without id still makes hits).

    ASCII letters are lower-cased; words are runs of ASCII letters and digits and
    non-ASCII characters. Missing texts have no words. Columns of ``docs`` with
    the names of the results are replaced. Repeated rows each get their result.
    """
    found, last = _all_but_last_pass(docs, benchmark, text, item_id, item_text, window)
    return found.mapInArrow(last, found.schema)


def _all_but_last_pass(docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, item_text: str, window: int):
    """What :func:`benchmark_hits` has before the last portion of items, and the pass over it that is left."""
    found = docs.drop(*_HITS.names).select(
        "*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _HITS])
    last = None
    for block in _blocks(benchmark, item_id, item_text, window):
        if last:
            found = reliable_checkpoint(found.mapInArrow(last, found.schema))
        last = _search(docs.sparkSession.sparkContext.broadcast(block), text)
    return found, last


def _search(shared, text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for part in W.slices(batches, text):
            names = part.schema.names
            words = W.find_words(part.column(names.index(text)), W.ALPHANUMERIC)
            hit, items = index.search(words)
            spans = part.column(names.index("hit_spans")).to_pylist()
            ids = part.column(names.index("hit_items")).to_pylist()
            edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
            new: dict[int, list] = {}
            for a, b in edges.reshape(-1, 2).tolist():
                # hit words of neighbouring texts may touch
                doc = int(np.searchsorted(words.offsets, a, "right")) - 1
                while a < b:
                    start, end = int(words.offsets[doc]), int(words.offsets[doc + 1])
                    if end > a:
                        new.setdefault(doc, []).append([a - start, min(b, end) - start])
                        a = min(b, end)
                    doc += 1
            for doc in range(part.num_rows):
                spans[doc] = _merged(spans[doc], new.get(doc, []))
                got = {index.items[i][0] for i in items.get(doc, ())} - {None}
                ids[doc] = sorted({*(ids[doc] or []), *got})
            made = {"n_words": pa.array(words.counts()),
                    "hit_spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                    "hit_items": pa.array(ids, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([made.get(n, c) for n, c in zip(names, part.columns, strict=True)], names=names)

    return run


def hit_words() -> Column:
    """Number of words that ``hit_spans`` covers."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def _cut(text: str, spans: list[list[int]]) -> str:
    """The text without these spans of words."""
    words = W.find_words(pa.array([text]), W.ALPHANUMERIC)
    raw, kept, done = text.encode(), [], 0
    for a, b in spans:
        kept.append(raw[done : words.starts[a]])
        done = int(words.ends[b - 1])
    return b"".join([*kept, raw[done:]]).decode()


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                          item_text: str = "text", window: int = WINDOW_WORDS, max_span: int = 0,
                          max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark text: spans of more than ``max_span`` hit words
    are cut out, and documents with more than the share ``max_coverage`` of their
    words hit are left out. Other documents stay as they are."""
    rows = packed(docs, text)
    found, last = _all_but_last_pass(rows, benchmark, "text", item_id, item_text, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in last(batches):
            n_words, spans = part.column("n_words").to_pylist(), part.column("hit_spans").to_pylist()
            keep = [sum(b - a for a, b in s) <= n * max_coverage for n, s in zip(n_words, spans, strict=True)]
            texts = part.column("text")
            if any(spans):
                values = texts.to_pylist()
                for i, found_here in enumerate(spans):
                    long = [s for s in found_here if s[1] - s[0] > max_span]
                    if keep[i] and long:
                        values[i] = _cut(values[i], long)
                texts = pa.array(values, texts.type)
            yield pa.RecordBatch.from_arrays([part.column("doc"), texts], names=["doc", "text"]).filter(pa.array(keep))

    return found.mapInArrow(run, rows.schema).select(*columns_of(docs, text))
