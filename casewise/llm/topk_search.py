"""Exact search for the rows with the highest inner product.

Candidates and queries meet in blocks of bounded size. Within a block the
threshold algorithm runs on one sorted list per dimension: the lists are read
from the end that favours a query, what they turn up is scored in full, and the
values at the reading positions bound the score of everything not yet seen. A
query stops when that bound is below its k-th best score. The best of all
blocks are then ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Largest expected number of candidates and of queries in a block.
CANDIDATES = 8192
QUERIES = 2048


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, score) positions of the k best rows for each query, itself left out.

    ``ids`` ascend; equal scores go to the smaller id. Reading depth doubles, and
    the rows that the lists turn up are scored for all queries still searching."""
    n, dims = rows.shape
    best_score = np.full((len(queries), k), -np.inf)
    best_row = np.full((len(queries), k), n)
    lists = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, lists, axis=0)
    seen = np.zeros(n, bool)
    active = np.arange(len(queries))
    depth = 0
    while len(active) and depth < n:
        to = min(n, max(2 * depth, 4 * k, n // 64))
        new = np.zeros(n, bool)
        new[lists[depth:to].ravel()] = True
        new[lists[n - to : n - depth].ravel()] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        depth = n if seen.all() else to
        for some in np.array_split(active, max(1, len(active) * len(new) // 2_000_000)):
            scores = queries[some] @ rows[new].T
            scores[query_ids[some][:, None] == ids[new][None, :]] = -np.inf
            _keep_best(scores, new, some, best_score, best_row, k)
        if depth < n:
            q = queries[active]
            bound = np.where(q > 0, q * values[n - depth - 1], q * values[depth]).sum(axis=1)
            active = active[bound >= best_score[active, k - 1]]  # an equal score may have a smaller id
    query, rank = np.nonzero(best_row < n)
    return query, best_row[query, rank], best_score[query, rank]


def _keep_best(scores: np.ndarray, rows: np.ndarray, queries: np.ndarray, best_score: np.ndarray,
               best_row: np.ndarray, k: int) -> None:
    if not scores.size:
        return
    least = best_score[queries, k - 1]
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    at, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    at = np.concatenate([at, np.repeat(np.arange(len(queries)), k)])
    row = np.concatenate([rows[column], best_row[queries].ravel()])
    score = np.concatenate([scores[at[: len(column)], column], best_score[queries].ravel()])
    order = np.lexsort((row, -score, at))
    at, row, score = at[order], row[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    top = rank < k
    best_score[queries[at[top]], rank[top]] = score[top]
    best_row[queries[at[top]], rank[top]] = row[top]


def top_k(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score) of the k rows with the highest inner
    product with each row where ``is_query`` holds, the row itself left out.

    ``vector`` is an array of doubles with whole numbers, so that scores are exact
    below 2^53. Rows without an id, and vectors that are NULL, empty or hold a
    NULL, NaN or infinite component, take no part; vectors of different lengths
    only meet their like. Of repeated ids one row counts. With fewer than k other
    rows, all are returned. Equal scores go to the smaller id.
    """
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (
        vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & good)
        .select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("x"), is_query.alias("q"))
        .groupBy("id").agg(F.min(F.struct("x", "q")).alias("r")).select("id", "r.x", "r.q"))
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    row_blocks, query_blocks = math.ceil(n / CANDIDATES) or 1, math.ceil(n_queries / QUERIES) or 1

    def block(blocks: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    size = F.size("x").alias("size")
    met = rows.select("id", "x", size, F.lit(False).alias("asks"), block(row_blocks, "rows").alias("rows"),
                      every(query_blocks).alias("queries")).unionByName(
        rows.where("q").select("id", "x", size, F.lit(True).alias("asks"), every(row_blocks).alias("rows"),
                               block(query_blocks, "queries").alias("queries")))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids = table["id"].to_numpy()
        x = table["x"].combine_chunks()
        x = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        query, row, score = threshold_search(x[asks], ids[asks], x[~asks], ids[~asks], k)
        return pa.table({"query_id": ids[asks][query], "vec_id": ids[~asks][row], "score": score.astype(np.int64)})

    found = met.groupBy("rows", "queries", "size").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
