"""Conversations that begin alike, as a tree of shared turns.

A node stands for a sequence of turns (role and text) that at least one conversation
begins with; the root for the empty one. What a whole subtree holds is told by the
Euler tour, which enters and leaves every node once: each entry adds the node's own
figures, and a subtree's are the difference between what the tour has still to come
at its entry and at its exit.

The tour is a linked list over all nodes, ranked in two steps. Nodes are kept in
ranges of conversation ids, so most of the tour runs within one range; each task
follows it there and gives out where it leaves. What remains is a list of entry
points. A task follows it if it is short; in a long one, links double in length
every round until all reach the end.

A conversation, the children of a node and the conversations through a node may each
be a large share of all rows. So turns are numbered by ranges whose totals are then
carried on, and siblings are linked within ranges first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm.groups import with_group_values
from casewise.session import reliable_checkpoint

#: Expected number of nodes in a range.
RANGE = 500_000
_KEY = ["depth", "k1", "k2"]
#: Place of the range's number in a node's number.
_RANGE_BITS = 33


def word_count(text: str | Column) -> Column:
    """Number of words, parted by white space of ASCII."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _running(turns: DataFrame, how, values: list[str], combine) -> DataFrame:
    """``turns`` with ``values`` aggregated from the start of each conversation to each turn.

    A long conversation lies in several ranges. Only those need what came before
    their range, so ``before`` has no more rows than there are ranges."""
    here = Window.partitionBy("conv", "range").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv", "range").agg(*[how(v).alias(v) for v in values])
    before = totals.select("conv", "range", *[how(v).over(earlier).alias(f"before_{v}") for v in values]).where(
        F.col(f"before_{values[0]}").isNotNull())
    rest = [c for c in turns.columns if c not in values]
    return turns.select(*rest, *[how(v).over(here).alias(v) for v in values]).join(
        F.broadcast(before), ["conv", "range"], "left").select(
        *rest, *[combine(F.col(v), F.coalesce(f"before_{v}", F.lit(0))).alias(v) for v in values])


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the key of the sequence up to it (``k1``, ``k2``) and before it (``p1``, ``p2``).

    A key is made of the digests of the numbered turns, which add up in any grouping."""
    placed = reliable_checkpoint(
        turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("conv", "turn", "digest", "row")
        .sortWithinPartitions("conv", "turn", "digest", "row").select(
            "conv", "digest", "tokens", F.lit(1).cast("long").alias("depth"), F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("line")))
    numbered = _running(placed, F.sum, ["depth"], lambda a, b: a + b)
    item = F.sha2(F.concat_ws(":", "depth", "digest"), 256)
    own = [F.conv(F.substring(item, at, 15), 16, 10).cast("long") for at in (1, 16)]
    items = reliable_checkpoint(numbered.withColumns({"k1": own[0], "k2": own[1], "i1": own[0], "i2": own[1]}))
    found = _running(items, F.bit_xor, ["k1", "k2"], lambda a, b: a.bitwiseXOR(b))
    return found.select("conv", "depth", "k1", "k2", "tokens", *[
        F.col(f"k{i}").bitwiseXOR(F.col(f"i{i}")).alias(f"p{i}") for i in (1, 2)])


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node, numbered by ranges of the smallest conversation through it."""
    grouped = reliable_checkpoint(prefixes.groupBy(*_KEY).agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.max("tokens").alias("tokens"),
        F.min("p1").alias("p1"), F.min("p2").alias("p2")))
    ranges = max(8, math.ceil(grouped.count() / RANGE))
    return reliable_checkpoint(
        grouped.repartitionByRange(ranges, "conv", "depth").sortWithinPartitions("conv", "depth")
        .withColumn("node", F.monotonically_increasing_id()))


def _family(nodes: DataFrame) -> DataFrame:
    """(node, parent, parent_conv, n_children, first_child) for every node."""
    none = F.lit(None).cast("long")
    both = nodes.select(*_KEY, "node", "conv", none.alias("child")).unionByName(
        nodes.where("depth > 0").select(
            (F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"), none.alias("node"),
            none.alias("conv"), F.col("node").alias("child")))
    values = {"parent": ("max", F.col("node")), "parent_conv": ("max", F.col("conv")), "first_child": ("min", F.col("child")),
              "n_children": ("sum", F.when(F.col("child").isNotNull(), 1).otherwise(0))}
    told = with_group_values(both, _KEY, values, F.coalesce("node", "child"))
    of_child = F.col("child").isNotNull()
    return told.groupBy(F.coalesce("node", "child").alias("node")).agg(
        *[F.max(F.when(of_child, F.col(c))).alias(c) for c in ("parent", "parent_conv")],
        *[F.max(F.when(~of_child, F.col(c))).alias(c) for c in ("n_children", "first_child")])


def _with_siblings(family: DataFrame) -> DataFrame:
    """``family`` with the next child of the same parent: in the same range, or the first in a later one."""
    ranged = family.withColumn("range", F.shiftright("node", _RANGE_BITS))
    by_range = ranged.where("parent is not null").groupBy("parent", "range").agg(F.min("node").alias("first"), F.max("node").alias("node"))
    across = by_range.select("node", F.lead("first").over(Window.partitionBy("parent").orderBy("range")).alias("across"))
    within = F.lead("node").over(Window.partitionBy("parent", "range").orderBy("node"))
    return ranged.withColumn("within", within).join(across, "node", "left").withColumn(
        "sibling", F.coalesce("within", "across")).drop("within", "across")


_FOLLOWED = ("node long, enter_to long, exit_to long, enter_leaves long, exit_leaves long, enter_saved long, exit_saved long, "
             "enter_first boolean, exit_first boolean")


def follow(arc: np.ndarray, after: np.ndarray, sums: list[np.ndarray]) -> np.ndarray:
    """Follow a linked list as far as it stays among the arcs ``arc`` (ascending).

    ``after`` has the arc that comes after each, -1 at the end, and ``sums`` figures of
    each. Both are changed: to the arc where the list goes on elsewhere, and to the
    sums until then. Returns which arcs the list comes to from elsewhere."""
    at = np.minimum(np.searchsorted(arc, after), len(arc) - 1)
    jump = np.where(arc[at] == after, at, -1)
    first = np.ones(len(arc), bool)
    first[jump[jump >= 0]] = False
    while len(go := np.flatnonzero(jump >= 0)):
        to = jump[go]
        for s in sums:
            s[go] += s[to]
        after[go] = after[to]
        jump[go] = jump[to]
    return first


def _table(batches: Iterator[pa.RecordBatch], order: str) -> dict[str, np.ndarray]:
    """All rows of a task by column, or nothing if it has none."""
    rows = [b for b in batches if len(b)]
    return {c: v.to_numpy().copy() for c, v in zip(rows[0].schema.names, pa.Table.from_batches(rows).sort_by(order), strict=True)} if rows else {}


def _follow_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tour among the nodes of a task; an arc has twice its node's number, and one more if it leaves the node."""
    rows = _table(batches, "node")
    if rows:
        zero = np.zeros(len(rows["node"]), np.int64)
        arc, after, leaves, saved = (np.column_stack(x).ravel() for x in (
            (2 * rows["node"], 2 * rows["node"] + 1), (rows["enter"], rows["exit"]), (rows["leaf"], zero), (rows["saved"], zero)))
        first = follow(arc, after, [leaves, saved])
        columns = [rows["node"], *[half for c in (after, leaves, saved, first) for half in (c[::2], c[1::2])]]
        names = [c.split()[0] for c in _FOLLOWED.split(", ")]
        yield from pa.table(dict(zip(names, columns, strict=True))).to_batches(max_chunksize=10_000)


def _follow_arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _table(batches, "arc")
    if rows:
        follow(rows["arc"], rows["to"], [rows["leaves"], rows["saved"]])
        yield from pa.table(rows).to_batches(max_chunksize=10_000)


def _rank(heads: DataFrame) -> DataFrame:
    """Sums from each arc of a linked list (arc, to, leaves, saved) to its end, where ``to`` is -1.

    A list that is no longer than a range is followed by one task."""
    if heads.count() <= RANGE:
        return reliable_checkpoint(heads.coalesce(1).mapInArrow(_follow_arcs, heads.schema))
    while not heads.where("to >= 0").isEmpty():
        target = heads.select(F.col("arc").alias("to"), F.col("to").alias("next"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        moved = heads.where("to >= 0").join(target, "to").select(
            "arc", F.col("next").alias("to"), (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saved") + F.col("s")).alias("saved"))
        heads = reliable_checkpoint(heads.where("to < 0").unionByName(moved))
    return heads


def _subtrees(nodes: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens) over each node's subtree, itself included.

    ``nodes`` has the family columns, ``sibling`` and what each node saves itself."""
    def arc(of: str, leaving: int) -> Column:
        return F.col(of) * 2 + leaving

    tour = nodes.select(
        "node", "range", (F.col("n_children") == 0).cast("long").alias("leaf"), "saved",
        F.coalesce(arc("first_child", 0), arc("node", 1)).alias("enter"),
        F.coalesce(arc("sibling", 0), arc("parent", 1), F.lit(-1)).alias("exit"))
    followed = reliable_checkpoint(tour.repartition("range").mapInArrow(_follow_nodes, _FOLLOWED))
    heads = None
    for side, leaving in (("enter", 0), ("exit", 1)):
        part = followed.where(f"{side}_first").select(
            arc("node", leaving).alias("arc"), *[F.col(f"{side}_{c}").alias(c) for c in ("to", "leaves", "saved")])
        heads = part if heads is None else heads.unionByName(part)
    ranked = _rank(reliable_checkpoint(heads))
    # where entry and exit go on at one place, the rest of the tour cancels out
    apart = F.col("enter_to") != F.col("exit_to")
    found = followed
    for side in ("enter", "exit"):
        rest = ranked.select(F.col("arc").alias(f"{side}_to"), F.col("leaves").alias(f"{side}_l"), F.col("saved").alias(f"{side}_s"))
        joined = found.where(apart).join(rest, f"{side}_to", "left")
        found = joined.unionByName(found.where(~apart), allowMissingColumns=True)

    def total(c: str) -> Column:
        rest = F.coalesce(f"enter_{c[0]}", F.lit(0)) - F.coalesce(f"exit_{c[0]}", F.lit(0))
        return F.col(f"enter_{c}") - F.col(f"exit_{c}") + rest

    return found.select("node", total("leaves").alias("n_leaves"), total("saved").alias("saved_tokens"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in order; only the hash so far is kept."""
    now, digest, done = None, hashlib.sha256(), []
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in _KEY), strict=True))
        ids = batch["conv"].to_pylist()
        at = 0
        while at < len(ids):
            end = at + 1
            while end < len(ids) and keys[end] == keys[at]:
                end += 1
            if keys[at] == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = keys[at], hashlib.sha256()
            digest.update(",".join(map(str, ids[at:end])).encode())
            at = end
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*_KEY, "ends_sha256"])
            done = []
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*now, digest.hexdigest())], names=[*_KEY, "ends_sha256"])


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation that begins with the node's turns, and
    ``depth`` their number; together they name the node. ``parent_conv_id`` is its
    parent's. ``n_convs`` conversations begin so, and ``n_children`` different turns
    follow. ``n_leaves`` and ``saved_tokens`` are for the whole subtree: its nodes
    without children, and the words that are saved if each shared turn is kept once.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas, of the
    conversations that end here.

    Turns are in order of their number, missing ones first; equal numbers in an order
    that depends on role and text only. A NULL role or text is an empty one, repeated
    rows are turns of their own, and turns without a conversation are left out.
    ``conversations`` (conv_id) may name ones that have no turn; they end at the root.
    Other columns are ignored. Without any conversation there is no node, not even the root.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    given = reliable_checkpoint(turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv"), "turn", word_count(text).alias("tokens"),
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("digest")))
    prefixes = reliable_checkpoint(_prefixes(given))
    named = given.select("conv")
    if conversations is not None:
        named = named.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv")))
    zero = F.lit(0).cast("long")
    roots = named.distinct().select("conv", *[zero.alias(c) for c in (*_KEY, "tokens", "p1", "p2")])
    every = prefixes.unionByName(roots)
    nodes = _nodes(every)
    family = _with_siblings(reliable_checkpoint(_family(nodes)))
    whole = reliable_checkpoint(nodes.join(family, "node").withColumn("saved", (F.col("n_convs") - 1) * F.col("tokens")))
    sums = _subtrees(whole)
    ends = every.groupBy("conv").agg(F.max(F.struct(*_KEY)).alias("last")).select("conv", "last.*")
    digests = ends.repartition(*_KEY).sortWithinPartitions(*_KEY, "conv").mapInArrow(
        _digests, "depth long, k1 long, k2 long, ends_sha256 string")
    return whole.join(sums, "node").join(digests, _KEY, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
