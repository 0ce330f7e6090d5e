"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint

_PARENTS = "node long, parent long"


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one task replaced by one link per node, to the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while (up := parent.get(x, x)) != top:
            parent[x] = top
            x = up
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    if parent:
        nodes = np.fromiter(parent, np.int64, len(parent))
        tops = np.fromiter((root(x) for x in list(parent)), np.int64, len(parent))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(tops)], names=["node", "parent"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, parent) for every node of ``links`` that reaches a smaller one;
    ``parent`` is the smallest node that it reaches. ``links`` has two long columns.

    Each round deals the links out by their larger node, so that a much-linked
    small node is no one task's burden, replaces a task's links by a forest, and
    then lets every node skip to its parent's parent. Every round is written to
    the checkpoint folder. It ends when each node has one parent and no parent
    has one itself.
    """
    a, b = links.columns
    now = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    while True:
        forest = reliable_checkpoint(
            now.repartition("node").mapInArrow(_forest, _PARENTS).distinct())
        up = forest.groupBy("node").agg(F.min("parent").alias("_up"), F.count(F.lit(1)).alias("_parents"))
        jumped = reliable_checkpoint(
            forest.join(up.select(F.col("node").alias("_of"), "_up", "_parents"), F.col("parent") == F.col("_of"), "left"))
        rows, nodes, moved = jumped.agg(
            F.count(F.lit(1)), F.count_distinct("node"), F.count("_up")).first()
        if rows == nodes and not moved:
            return forest
        skip = F.col("_up").isNotNull()
        now = jumped.select("node", F.coalesce("_up", "parent").alias("parent")).unionByName(
            jumped.where(skip).select(F.col("parent").alias("node"), F.col("_up").alias("parent")))
