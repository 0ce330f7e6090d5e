"""Values of a group brought back to its rows, whatever the group's size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The rows of a group are dealt to this many places.
PLACES = 64


def with_group_values(rows: DataFrame, key: list[str], values: dict[str, tuple[str, Column]],
                      spread: Column) -> DataFrame:
    """``rows`` with aggregates over all rows that share ``key``.

    ``values`` maps a new column to (``min``, ``max`` or ``sum``, input). One
    group may hold a large share of all rows, so no task gets a whole group:
    rows are dealt to places by a hash of ``spread`` and aggregated by key and
    place, a key's total is made from at most :data:`PLACES` such rows, and the
    total goes back to every place that has rows. NULL keys form one group.
    ``rows`` is read twice, so it should be cheap to read.
    """
    placed = rows.withColumn("_place", F.pmod(F.xxhash64(spread), F.lit(PLACES)).cast("int"))
    partial = placed.groupBy(*key, "_place").agg(*[getattr(F, how)(x).alias(c) for c, (how, x) in values.items()])
    totals = (
        partial.groupBy(*key)
        .agg(F.collect_list("_place").alias("_places"),
             *[getattr(F, how)(c).alias(c) for c, (how, _) in values.items()])
        .select(*[F.col(k).alias(f"_key_{k}") for k in key], *values, F.explode("_places").alias("_at"))
    )
    same = F.col("_place") == F.col("_at")
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return placed.join(totals, same, "left").select(*rows.columns, *values)
