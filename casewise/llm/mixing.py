"""Mixing document sources to target weights.

A source's natural weight is its share of all tokens. Temperature mixing raises
the shares to an exponent and normalises them: 1 keeps the shares, 0 gives each
source the same weight. The exponent is found by bisection, as the smallest
that keeps the mix within a limit: no source repeated more than ``max_epochs``
times, or an entropy of the weights of at most ``entropy``.

The weights are then realised within a token budget. The documents of each
source are dealt into ``BLOCKS`` blocks. Each pass over a source takes its
blocks in a new random order; the last pass ends where the source's budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint, work_folder

BLOCKS = 256
MAX_EPOCHS = 4.0
#: Halvings of the exponent's range that one job makes, by trying all their midpoints.
_HALVINGS = 5
_JOBS = 6


def token_count(text: str) -> Column:
    """Number of words that white space separates; 0 for a missing text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(totals: DataFrame, budget: float, max_epochs: float | None = MAX_EPOCHS,
                    entropy: float | None = None) -> float:
    """The smallest exponent for which the mix meets its limit.

    ``totals`` has the ``tokens`` (over 0) of each source. Give either
    ``max_epochs`` or ``entropy`` (in nats). Repetition is limited for exponents
    from 0 to 1, and the budget must allow the limit at 1; entropy can be as low
    as an exponent of 64 makes it.
    """
    if (max_epochs is None) == (entropy is None):
        raise ValueError("give one of max_epochs and entropy")
    all_tokens = totals.agg(F.sum("tokens")).first()[0]
    if not all_tokens:
        return 1.0
    if max_epochs is not None and budget > max_epochs * all_tokens:
        raise ValueError(f"{budget:g} tokens are more than {max_epochs:g} times the {all_tokens} there are")
    low, high = 0.0, 1.0 if max_epochs is not None else 64.0
    share = F.col("tokens") / F.lit(float(all_tokens))
    power = F.exp(F.col("x") * F.log(share))
    for job in range(_JOBS):
        steps = 1 << _HALVINGS
        tried = [low + (high - low) * i / steps for i in range(0 if job == 0 else 1, steps)]
        rows = (
            totals.select("tokens", F.explode(F.array(*[F.lit(x) for x in tried])).alias("x"))
            .groupBy("x").agg(F.sum(power).alias("z"), F.sum(power * F.log(power)).alias("e"),
                              F.max(power / share).alias("most")).collect())
        if max_epochs is not None:
            good = [r.x for r in rows if r.most / r.z * budget / all_tokens <= max_epochs]
        else:
            good = [r.x for r in rows if math.log(r.z) - r.e / r.z <= entropy]
        high = min([high, *good])
        low = max([low, *(x for x in tried if x < high)])
        if high == 0:
            break
    return high


def mix(docs: DataFrame, source: str = "source", text: str = "text", doc_id: str = "doc_id",
        budget: int | None = None, max_epochs: float | None = MAX_EPOCHS, entropy: float | None = None,
        columns: list[str] | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: a row for each time that a document is taken.

    Adds ``mix_epoch`` (the pass over its source, from 0), ``mix_block`` and
    ``mix_position`` (0 to 1; sorting by it interleaves the sources evenly), and
    replaces columns with these names. ``budget`` is in tokens, by default all
    tokens there are. A source ends at most one block short of its budget.
    Documents without a source are a source of their own, and a source without
    any tokens is not taken. ``columns`` limits the columns returned.
    """
    columns = [c for c in (columns or docs.columns) if c not in ("mix_epoch", "mix_block", "mix_position")]
    block = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS)).cast("int")
    blocks = reliable_checkpoint(
        docs.select(F.col(source).alias("_source"), block.alias("mix_block"), token_count(text).alias("n"))
        .groupBy("_source", "mix_block").agg(F.sum("n").alias("tokens")))
    totals = reliable_checkpoint(blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    n_tokens = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    budget = n_tokens if budget is None else budget
    exponent = mixing_exponent(totals, budget, max_epochs, entropy)
    power = F.pow(F.col("tokens") / F.lit(float(max(n_tokens, 1))), F.lit(exponent))
    z = totals.agg(F.sum(power)).first()[0] or 1.0
    epochs = totals.select(F.col("_source").alias("_of"), (power / z * budget / F.col("tokens")).alias("epochs"),
                           F.col("tokens").alias("all"))
    plan = _block_plan(blocks, epochs, seed)
    path = work_folder(docs.sparkSession, "mix-plan")
    # as a table its size is known, by which Spark chooses how to join it
    plan.write.parquet(path)
    plan = docs.sparkSession.read.schema(plan.schema).parquet(path)
    taken = docs.select(F.struct(*columns).alias("doc"), F.col(source).alias("_source"), block.alias("_block"))
    return taken.join(
        plan, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("mix_block"))
    ).select(*[F.col(f"doc.`{c}`").alias(c) for c in columns], "mix_epoch", "mix_block", "mix_position")


def _block_plan(blocks: DataFrame, epochs: DataFrame, seed: int) -> DataFrame:
    """Which blocks each pass over a source takes: (_of, mix_block, mix_epoch, mix_position)."""
    passes = epochs.select(
        "*", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("epochs"), F.lit(1)).cast("int") - 1)).alias("mix_epoch"))
    order = Window.partitionBy("_of", "mix_epoch").orderBy(F.xxhash64("mix_epoch", "mix_block", F.lit(seed)), "mix_block")
    so_far = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        blocks.join(passes, F.col("_source").eqNullSafe(F.col("_of")))
        .withColumn("_passed", so_far)
        # a whole pass ends within the budget but for rounding
        .where(F.col("mix_epoch") + F.col("_passed") / F.col("all") <= F.col("epochs") + 1e-9)
        .select("_of", "mix_block", "mix_epoch",
                ((F.col("mix_epoch") + (F.col("_passed") - F.col("tokens")) / F.col("all")) / F.col("epochs"))
                .alias("mix_position")))
