"""Near-duplicate vectors: those of one label with a high cosine, and their groups.

Unit vectors with a cosine of at least c have a squared distance of at most
2 - 2c. After a rotation that spreads differences evenly, vectors are split into
blocks of a few dimensions. Two vectors that are close as a whole are within a
block's share of the distance in at least one block, so the rows that join in the
range of any block are all candidates, and their cosine is then worked out exactly.

Equal vectors of a label are compared once and count as often as they occur. The
rows of a label are dealt to parts of bounded size, and each pair of parts is a group
of its own, so a label may hold any share of the rows. A group gives out numbers of
links, and of the links themselves only as many as hold its rows together.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.llm.components import connected_components
from casewise.llm.groups import with_group_values
from casewise.session import reliable_checkpoint

#: Dimensions of a block.
BLOCK = 16
#: Expected number of vectors in a part.
PART = 8192
#: Pairs that are compared at a time.
_STEP = 2_000_000


@functools.lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def _candidates(a: list[np.ndarray], b: list[np.ndarray], distance: float, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are near enough in one of the blocks that ``a`` and ``b`` are split into."""
    near = np.zeros((len(a[0]), len(b[0])), bool)
    for x, y in zip(a, b, strict=True):
        budget = distance * x.shape[1] / dims + 1e-5  # more than single precision can be off
        apart = x @ y.T
        apart *= -2
        apart += (x * x).sum(axis=1)[:, None]
        apart += (y * y).sum(axis=1)[None, :]
        near |= apart <= budget
    return np.nonzero(near)


def _cosines(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the pairs (a, b) of the unit vectors ``x`` and ``y``."""
    if len(a) * 20 > len(x) * len(y):  # so many that all products are quicker than picking
        return (x @ y.T)[a, b]
    return np.concatenate([np.zeros(0), *(
        np.einsum("ij,ij->i", x[a[i : i + 50_000]], y[b[i : i + 50_000]]) for i in range(0, len(a), 50_000))])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of linked rows; ``root`` has the smallest row of each row's tree."""
    while len(a):
        top, low = root[a], root[b]
        apart = top != low
        a, b, top, low = a[apart], b[apart], top[apart], low[apart]
        np.minimum.at(root, np.maximum(top, low), np.minimum(top, low))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def links_of(x: np.ndarray, copies: np.ndarray, first: np.ndarray, second: np.ndarray,
             min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row its links between the parts ``first`` and ``second`` (row numbers),
    counted by copies, and the smallest row that the links lead to."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    dims = x.shape[1]
    turned = (x @ rotation(dims)).astype(np.float32)
    blocks = [np.ascontiguousarray(turned[:, i : i + BLOCK]) for i in range(0, dims, BLOCK)]
    found, root = np.zeros(len(x)), np.arange(len(x))
    same = first is second
    for some in np.array_split(first, max(1, math.ceil(len(first) * len(second) / _STEP))):
        a, b = _candidates([z[some] for z in blocks], [z[second] for z in blocks], 2 - 2 * min_cosine, dims)
        linked = _cosines(x[some], x[second], a, b) >= min_cosine
        a, b = some[a[linked]], second[b[linked]]
        if same:
            a, b = a[a != b], b[a != b]
        else:
            found += np.bincount(b, copies[a], len(x))
        found += np.bincount(a, copies[b], len(x))
        _merge(root, a, b)
    return found.astype(np.int64), root


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors link if they have the same label and length and a cosine of at least
    ``min_cosine``, worked out in double precision. ``n_links`` is the number of other
    rows that a row links with, ``component_id`` the smallest id that its links lead to,
    itself included, and ``kept`` tells whether that is its own. Vectors that are NULL,
    empty, zero or hold a NULL, NaN or infinite component link with nothing, nor do rows
    without a label or an id. Repeated rows are rows of their own. Other columns are left
    out. An empty table gives an empty result.
    """
    rows = reliable_checkpoint(vectors.select(
        F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"),
        F.transform(f"`{vector}`", lambda c: c.cast("double")).alias("x")))
    finite = F.forall("x", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    takes_part = F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("x", lambda c: c != 0), F.lit(False))
    members = reliable_checkpoint(with_group_values(
        rows.where(takes_part), ["label", "x"], {"first": ("min", F.col("id")), "copies": ("sum", F.lit(1))}, F.col("id")))
    # of repeated rows with one id, the smallest one stands for the vector once
    distinct = reliable_checkpoint(
        members.where("id = first").groupBy("first", "label", "x").agg(F.max("copies").alias("copies"))
        .withColumn("size", F.size("x")))
    sized = with_group_values(distinct, ["label", "size"], {"n": ("sum", F.lit(1))}, F.col("first"))
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("first"), parts).cast("int")
    met = sized.select("first", "label", "size", "x", "copies", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")).select(
        "first", "label", "size", "x", "copies", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("first")
        ids, own, copies = (table[c].to_numpy() for c in ("first", "own", "copies"))
        x = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["x"].chunks]).reshape(len(ids), -1)
        low, high = (np.flatnonzero(own == table[c][0].as_py()) for c in ("low", "high"))
        if table["low"][0] == table["high"][0]:
            high = low
        found, root = links_of(x, copies, low, high, min_cosine)
        some = np.flatnonzero(found)
        return pa.table({"first": ids[some], "n": found[some], "parent": ids[root[some]]})

    found = reliable_checkpoint(met.groupBy("label", "size", "low", "high").applyInArrow(search, "first long, n long, parent long"))
    groups = connected_components(found.where("first <> parent").select("first", "parent"))
    results = found.groupBy("first").agg(F.sum("n").alias("n")).join(groups, F.col("first") == F.col("node"), "left").select(
        "first", F.lit(None).cast("long").alias("id"), F.lit(0).cast("long").alias("copies"), "n", "parent")
    # results go to the rows of each vector, of which there may be very many
    nothing = F.lit(None).cast("long")
    both = reliable_checkpoint(members.select("first", "id", "copies", nothing.alias("n"), nothing.alias("parent")).unionByName(results))
    told = with_group_values(both, ["first"], {"links": ("max", F.col("n")), "top": ("min", F.col("parent"))},
                             F.col("id")).where("id is not null")
    linked = told.select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("top", "first").alias("component_id"))
    alone = rows.where(~takes_part).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
