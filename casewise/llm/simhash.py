"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

A text's fingerprint has 64 bits; bit i is set when it is set in over half of
the hashes of the text's shingles. Two texts are linked when their fingerprints
differ in at most ``MAX_BITS`` bits, and linked texts form groups.

Comparing all fingerprints is out of the question, so they are filtered. Seen
as a ring of segments, two fingerprints within the limit have a segment from
which on the differences, added up, never exceed the budget's share of the
segments passed: with two bits over seven segments, three segments in a row
without a difference, at most one difference up to the sixth, two up to the
last. So only fingerprints that agree in three consecutive segments meet, and
of those only pairs that stay within the shares are compared in full.

Places where many different fingerprints meet would need too many pairs.
Their fingerprints take another exact way: two fingerprints differ in at most
two bits just when changing at most one bit in each makes them equal, so each
is listed under itself and its 64 neighbours, and those under one entry, 65 at
most, are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm import words as W
from casewise.llm.components import connected_components
from casewise.llm.groups import with_group_values
from casewise.llm.packing import columns_of, packed
from casewise.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Segments of the ring: first bit and width.
SEGMENTS = [(0, 10), (10, 9), (19, 9), (28, 9), (37, 9), (46, 9), (55, 9)]
#: Segments without any difference at the start of a chain.
EQUAL_SEGMENTS = 3
#: Up to so many fingerprints with an equal chain start are compared in pairs.
PAIRED = 64
_HASH_SEED = 42
_BYTE_BITS = np.uint64(0x0101010101010101)


def _shingle_hashes(found: W.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of every text, and how many each text has."""
    n_words = found.counts()
    # one space after each word, nothing else between them
    keep = found.data != 0
    gaps = np.zeros(len(found.data) + 1, bool)
    gaps[found.ends] = True
    lengths = found.ends - found.starts
    starts = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths + 1, out=starts[1:])
    joined = np.full(int(starts[-1]), 32, np.uint8)
    places = np.ones(len(joined), bool)
    places[starts[1:] - 1] = False
    joined[places] = found.data[keep]
    joined[joined == 0xFF] = 0  # NUL characters, moved out of the way by the word table
    n = np.where(n_words == 0, 0, np.maximum(n_words - size + 1, 1))
    first = np.repeat(found.offsets[:-1] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
    last = np.minimum(first + size, np.repeat(found.offsets[1:], n))
    text, of = joined.tobytes(), xxhash.xxh64_intdigest
    pairs = zip(starts[first].tolist(), (starts[last] - 1).tolist(), strict=True)
    return np.fromiter((of(text[a:b], _HASH_SEED) for a, b in pairs), np.uint64, len(first)), n


def _majority_bits(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Per text, the 64 bits that over half of its hashes have."""
    out = np.zeros(len(n), np.uint64)
    some = np.flatnonzero(n)
    if not len(some):
        return out
    # counters of 8 bits, eight to a word, hold sums of up to 255 hashes
    pieces = -(-n[some] // 255)
    first_piece = np.concatenate(([0], np.cumsum(pieces)[:-1]))
    within = np.arange(int(pieces.sum())) - np.repeat(first_piece, pieces)
    starts = np.repeat(np.concatenate(([0], np.cumsum(n[some])[:-1])), pieces) + 255 * within
    for shift in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(shift)) & _BYTE_BITS, starts)
        counts = np.add.reduceat(packed.view(np.uint8).reshape(-1, 8).astype(np.int64), first_piece, axis=0)
        for byte in range(8):
            out[some] |= (2 * counts[:, byte] > n[some]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the text replaced by ``simhash``, its fingerprint as a long.

    ASCII letters are lower-cased and words are what white space separates. A
    text with fewer words than a shingle is one shingle; a text without words,
    or a missing one, has fingerprint 0.
    """
    rest = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, text):
            hashes, n = _shingle_hashes(W.find_words(part.column(part.num_columns - 1), W.SPACED), shingle_words)
            bits = _majority_bits(hashes, n).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(bits)], names=[*part.schema.names[:-1], "simhash"])

    rows = docs.select(*rest, text)
    schema = rows.drop(text).withColumn("simhash", F.lit(0).cast("long")).schema
    return rows.mapInArrow(run, schema)


def within_shares(different: np.ndarray, start: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Whether the differing bits, added up segment by segment around the ring
    from segment ``start``, stay within the budget's share all the way."""
    per_segment = np.stack(
        [np.bitwise_count((different >> np.uint64(at)) & np.uint64((1 << width) - 1)) for at, width in SEGMENTS],
        axis=1).astype(np.int64)
    m = len(SEGMENTS)
    ring = (start[:, None] + np.arange(m)) % m
    sums = np.cumsum(np.take_along_axis(per_segment, ring, axis=1), axis=1)
    return (sums * m <= max_bits * np.arange(1, m + 1)).all(axis=1)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each chain start."""
    for batch in batches:
        lists = batch.column(1)
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        prints = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        chain = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        for size in np.unique(sizes):
            which = np.flatnonzero(sizes == size)
            i, j = np.triu_indices(int(size), 1)
            for some in np.array_split(which, max(1, len(which) * len(i) // 500_000)):
                first = (ends[some] - size)[:, None]
                a, b = prints[(first + i).ravel()], prints[(first + j).ravel()]
                near = within_shares(a ^ b, np.repeat(chain[some], len(i)))
                near[near] = np.bitwise_count(a[near] ^ b[near]) <= MAX_BITS
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[near].view(np.int64)), pa.array(b[near].view(np.int64))], names=["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct, one long column
    ``simhash``) that differ in at most :data:`MAX_BITS` bits, directly or
    through others that do."""
    x = F.col("simhash")

    def chain_start(i: int):
        parts = [SEGMENTS[(i + k) % len(SEGMENTS)] for k in range(EQUAL_SEGMENTS)]
        mask = sum(((1 << width) - 1) << at for at, width in parts)
        mask = mask - (1 << 64) if mask >= 1 << 63 else mask
        return F.struct(F.lit(i).alias("chain"), x.bitwiseAND(F.lit(mask)).alias("bits"))

    keys = prints.select("simhash", F.inline(F.array(*[chain_start(i) for i in range(len(SEGMENTS))])))
    met = reliable_checkpoint(
        with_group_values(keys, ["chain", "bits"], {"n": ("sum", F.lit(1))}, x).where("n > 1"))
    paired = (
        met.where(F.col("n") <= PAIRED).groupBy("chain", "bits").agg(F.collect_list("simhash").alias("prints"))
        .select("chain", "prints").mapInArrow(_pairs, "a long, b long"))
    neighbours = F.array(x, *[x.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)])
    crowded = (
        met.where(F.col("n") > PAIRED).select("simhash").distinct()
        .select("simhash", F.explode(neighbours).alias("changed"))
        .groupBy("changed").agg(F.min("simhash").alias("b"), F.collect_list("simhash").alias("all"))
        .where(F.size("all") > 1)
        .select(F.explode("all").alias("a"), "b").where("a != b"))
    return paired.unionByName(crowded).distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of ``docs`` without its text, with ``simhash``, ``group_simhash``
    (the group's smallest fingerprint, which names the group) and
    ``component_id`` (the smallest id in the group; NULL if none has an id).

    Equal texts are one fingerprint and are joined to their group at the end, so
    copies never meet each other. Repeated rows are all kept. Columns of ``docs``
    with the names of the results are replaced.
    """
    marked = reliable_checkpoint(fingerprints(packed(docs, text, id=doc_id), "text", shingle_words))
    distinct = reliable_checkpoint(marked.groupBy("simhash").agg(F.min("id").alias("least")))
    up = connected_components(near_links(distinct.select("simhash")))
    grouped = reliable_checkpoint(
        distinct.join(up.withColumnRenamed("node", "simhash"), "simhash", "left").select(
            "simhash", "least", F.coalesce("parent", "simhash").alias("group_simhash")))
    named = with_group_values(
        grouped, ["group_simhash"], {"component_id": ("min", F.col("least"))}, F.col("simhash"))
    # rows and the list of fingerprints are one table here, so that a fingerprint's rows get its group
    no_row, unset = F.lit(None), F.lit(None).cast("long")
    both = marked.select(
        F.lit(True).alias("is_row"), "doc", "id", "simhash", unset.alias("g"), F.lit(None).cast(marked.schema["id"].dataType).alias("c")
    ).unionByName(named.select(
        F.lit(False).alias("is_row"), no_row.cast(marked.schema["doc"].dataType).alias("doc"),
        no_row.cast(marked.schema["id"].dataType).alias("id"), "simhash",
        F.col("group_simhash").alias("g"), F.col("component_id").alias("c")))
    filled = with_group_values(
        both, ["simhash"], {"group_simhash": ("min", F.col("g")), "component_id": ("min", F.col("c"))}, F.col("id"))
    results = ("simhash", "group_simhash", "component_id")
    return filled.where("is_row").select(*columns_of(docs, None, (text, *results)), *results)


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, and of
    repeated rows one. A group in which no row has an id keeps one row too.

    Rows are told apart by a hash of all their columns, which stays the same
    however often ``docs`` is read."""
    marked = packed(docs, text, id=doc_id, row=F.xxhash64(*docs.columns))
    found = near_duplicates(marked.select("row", "id", "text"), "id", "text", shingle_words)
    kept = found.groupBy("group_simhash").agg(
        F.min(F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))).alias("kept")).select("kept.row")
    one = Window.partitionBy("row").orderBy("row")
    return (marked.join(kept, "row", "left_semi").withColumn("copy", F.row_number().over(one))
            .where("copy = 1").select(*columns_of(docs, text)))
