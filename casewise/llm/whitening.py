"""Whitening of embeddings: uncorrelated components of equal variance.

Equal vectors are brought together first, so that each distinct vector is fitted
and projected once, whatever its number of copies; in the fit it counts once or as
often as it occurs. Vectors have whole numbers as components (see :func:`grid`), so
that sums are exact however far the data lie from zero. They are centred before any
product is taken, and every task gives out the products of its vectors summed up.
What reaches the driver grows with the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.llm.groups import with_group_values
from casewise.session import reliable_checkpoint, work_folder

#: Components with less than this share of the largest variance are rounding errors.
_LEAST_SHARE = 1e-12


def grid(vector: str | Column, steps: int, offset: int = 0) -> Column:
    """Components in steps of 1/``steps``, rounded down; NULL if one is NULL, NaN or infinite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)


def _product_sums(rows: DataFrame, column: str, centre, dims: int) -> np.ndarray:
    """Sum over ``rows`` of the products of each two components, times ``weight``, once ``centre`` has centred them."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = centre(_matrix(batch, column))
            total += (x * batch["weight"].to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(total.ravel())], names=["cell", "value"])

    cells = rows.select(column, "weight").mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).collect()
    out = np.zeros(dims * dims)
    for cell, value in cells:
        out[cell] = value
    return out.reshape(dims, dims)


def whiten(vectors: DataFrame, components: int = 16, by_count: bool = False, vec_id: str = "vec_id",
           vector: str = "vector") -> DataFrame:
    """(vec_id, whitened, deviation, n, explained, identity_error) for every row of ``vectors``.

    ``vector`` is an array of longs. The covariance is fitted on the distinct vectors,
    each counted once or, with ``by_count``, as often as it occurs; ``n`` is their
    number so counted. ``whitened`` has the vector's first ``components`` principal
    components, by falling variance, each divided by its standard deviation; components
    without any variance are left out. ``explained`` has their shares of the whole
    variance. ``deviation`` is the exact sum over dimensions of (n x - sum of x)^2, or
    NULL if it exceeds a long. ``identity_error`` is measured on the result: how far the
    covariance of ``whitened`` is from the identity at most.

    Rows whose vector is NULL, empty, holds a NULL, or has another length than most
    distinct vectors are left out. Repeated rows each have their result; a row's id may
    be NULL. Other columns are left out. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = work_folder(spark, "whitening")
    x = F.col(f"`{vector}`")
    rows = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), x.alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda c: c.isNotNull())
    ).withColumn("key", F.unhex(F.sha2(F.col("x").cast("string"), 256)))
    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("long")
    # as a table, equal components take little room
    rows.groupBy("key").agg(F.any_value("x").alias("x"), weight.alias("weight")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("key binary, x array<long>, weight long").parquet(f"{folder}/distinct")
    most = distinct.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = "key binary, whitened array<double>, deviation long"
    if most is None:
        return _result(rows, spark.createDataFrame([], schema), 0, np.zeros(0), 0.0)
    dims = most["dims"]
    distinct = distinct.where(F.size("x") == dims)
    sums = distinct.select("weight", F.posexplode("x").alias("i", "c")).groupBy("i").agg(
        F.sum("weight").alias("n"), F.sum(F.col("c") * F.col("weight")).alias("s")).orderBy("i").collect()
    n, total = sums[0]["n"], np.array([r["s"] for r in sums], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n  # exact up to the division

    variance, axes = np.linalg.eigh(_product_sums(distinct, "x", centred, dims) / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    kept = [i for i in range(min(components, dims)) if variance[i] > _LEAST_SHARE * variance[0] and variance[0] > 0]
    project = axes[:, kept] / np.sqrt(variance[kept])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x")
            whitened = centred(x) @ project
            apart = n * x - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = np.einsum("ij,ij->i", apart, apart)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * len(kept)
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.ListArray.from_arrays(offsets, whitened.ravel()), batch["weight"],
                 pa.array(deviation, mask=~fits)], names=["key", "whitened", "weight", "deviation"])

    schema = "key binary, whitened array<double>, weight long, deviation long"
    distinct.select("key", "x", "weight").mapInArrow(apply, schema).write.parquet(f"{folder}/whitened")
    whitened = spark.read.schema(schema).parquet(f"{folder}/whitened")
    error = 0.0
    if kept:
        mean = np.array([r["m"] for r in whitened.select("weight", F.posexplode("whitened").alias("i", "c")).groupBy("i").agg(
            (F.sum(F.col("c") * F.col("weight")) / n).alias("m")).orderBy("i").collect()])
        error = float(np.abs(_product_sums(whitened, "whitened", lambda w: w - mean, len(kept)) / n - np.eye(len(kept))).max())
    return _result(rows, whitened, n, variance[kept] / variance.sum(), error)


def _result(rows: DataFrame, whitened: DataFrame, n: int, explained: np.ndarray, error: float) -> DataFrame:
    """Each distinct vector's results at all of its rows, of which there may be very many."""
    result = F.struct("whitened", "deviation").alias("result")
    both = reliable_checkpoint(
        rows.select("key", "vec_id", F.lit(True).alias("row")).unionByName(
            whitened.select("key", result), allowMissingColumns=True))
    told = with_group_values(both, ["key"], {"found": ("max", F.col("result"))}, F.col("vec_id"))
    return told.where(F.col("row") & F.col("found").isNotNull()).select(
        "vec_id", "found.whitened", "found.deviation", F.lit(n).cast("long").alias("n"),
        F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
