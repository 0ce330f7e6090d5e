"""Words of whole batches of texts as numpy arrays.

Texts arrive in tasks as Arrow string columns. The functions here work on the
column's bytes directly: they find the words of all texts of a batch at once
and give every word a 64-bit hash, so no Python object is made per word.
Missing texts count as empty. Words are told apart by their 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def lower_ascii_table(separators: bytes) -> np.ndarray:
    """Byte table that lower-cases A-Z and turns every separator into 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space. NUL is a word character,
#: so it is moved to 0xFF, which UTF-8 never uses.
SPACED = lower_ascii_table(b" \t\n\v\f\r")
SPACED[0] = 0xFF
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = lower_ascii_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``size`` text bytes, of one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """Words of a batch: ``data`` holds mapped bytes, word ``i`` is
    ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]`` to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word: a polynomial over its bytes, from running sums
        that are divided by the power at the word's start, then mixed."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers, inverses = _powers(len(self.data))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self.data * powers[: len(self.data)], out=sums[1:])
        h = (sums[self.ends] - sums[self.starts]) * inverses[self.starts]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


_POWERS = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            made.append(np.cumprod(powers, dtype=np.uint64))
        if size > 8 * SLICE_BYTES:  # one very long text: not worth keeping
            return made[0], made[1]
        _POWERS = (made[0], made[1])
    return _POWERS


def find_words(column: pa.Array, table: np.ndarray) -> Words:
    """The words of every text of ``column``, where ``table`` maps separators to 0."""
    data, offsets = text_bytes(column)
    data = table[data]
    inside = data != 0
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False  # no word runs from one text into the next
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def word_hash(word: str, table: np.ndarray = SPACED) -> int:
    """The hash that :meth:`Words.hashes` gives to ``word``."""
    return int(find_words(pa.array([word]), table).hashes()[0])


class HashIndex:
    """Positions of 64-bit keys in a sorted array, found for many keys at once.

    The top bits of a key lead to a bucket of about one entry."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys.astype(np.uint64))
        self.bits = max(1, len(keys).bit_length())
        edges = np.arange((1 << self.bits) + 1, dtype=np.float64) * 2.0 ** (64 - self.bits)
        tops = (self.keys >> np.uint64(64 - self.bits)).astype(np.int64)
        self.first = np.searchsorted(tops, np.arange(len(edges))).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted key, -1 where there is none."""
        tops = (wanted >> np.uint64(64 - self.bits)).astype(np.int64)
        at, end = self.first[tops], self.first[tops + 1]
        found = np.full(len(wanted), -1, np.int32)
        left = np.flatnonzero(at < end)
        at = at[left]
        while len(left):
            hit = self.keys[at] == wanted[left]
            found[left[hit]] = at[hit]
            at = at + 1
            more = ~hit & (at < end[left])
            left, at = left[more], at[more]
        return found
