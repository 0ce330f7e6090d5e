"""Quarters in which the reporting of a suspect drug jumped or fell to a new level.

Each drug's reports per quarter are cut into segments of one level. Within a segment
reports come in as by chance at its mean rate; a cut has a price, so that it is made
only where the levels differ clearly. The cheapest cuts are found exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.schemas import SUSPECT
from casewise.sources.store import CaseTables

#: Price of a cut, in natural units of information.
CUT_PRICE = 8.0
#: Costs that are less than this apart are equal.
_EQUAL = 1e-6

_SEGMENTS = "generic_name string, segment int, first int, last int, reports long"


def cut_series(counts: np.ndarray, price: float = CUT_PRICE) -> list[int]:
    """Where each segment of the series starts, at the lowest cost; of equal ones, with the earliest cuts."""
    n = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)])

    def costs(start: int) -> np.ndarray:
        """Cost of everything from ``start`` on, by the end of the first segment."""
        reports = (total[start + 1 :] - total[start]).astype(float)
        level = np.maximum(reports, 1) / np.arange(1, n - start + 1)
        return -reports * np.log(level) + rest[start + 1 :]

    rest = np.zeros(n + 1)  # what a cut there and all after it cost
    for start in range(n - 1, -1, -1):
        rest[start] = costs(start).min() + price
    starts, spare = [0], _EQUAL
    while True:
        here = costs(starts[-1])
        end = int(np.argmax(here < here.min() + spare))
        spare -= here[end] - here.min()
        if starts[-1] + end + 1 == n:
            return starts
        starts.append(starts[-1] + end + 1)


def reporting_shifts(tables: CaseTables) -> DataFrame:
    """One row per segment: ``generic_name``, ``segment`` (from 1), ``first_quarter``,
    ``last_quarter``, ``reports`` and ``quarterly_mean``.

    Reports count once per suspect generic name, as it is stored; those without a
    receipt date and empty names are left out. All series span the quarters from the
    first to the last with any such report.
    """
    quarter = (F.year("receipt_date") * 4 + F.quarter("receipt_date") - 1).alias("quarter")
    dated = tables.reports.where(F.col("receipt_date").isNotNull()).select("safety_report_id", quarter)
    named = tables.drugs.where((F.col("drug_role") == SUSPECT) & (F.col("generic_name") != "")).select("safety_report_id", "generic_name")
    counts = named.distinct().join(dated, "safety_report_id").groupBy("generic_name", "quarter").agg(F.count(F.lit(1)).alias("n"))
    series = counts.groupBy("generic_name").agg(F.collect_list("quarter").alias("quarters"), F.collect_list("n").alias("n"))
    span = counts.agg(F.min("quarter").alias("from"), F.max("quarter").alias("to"))  # one row

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                filled = np.zeros(r["to"] - r["from"] + 1, np.int64)
                filled[np.array(r["quarters"]) - r["from"]] = r["n"]
                starts = cut_series(filled)
                rows += [(r["generic_name"], i, r["from"] + a, r["from"] + b - 1, int(filled[a:b].sum()))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(filled)], strict=True), 1)]
            if rows:
                types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=[c.split()[0] for c in _SEGMENTS.split(", ")])

    def first_day(column: str) -> Column:
        return F.make_date(F.floor(F.col(column) / 4).cast("int"), F.col(column) % 4 * 3 + 1, F.lit(1))

    return series.join(F.broadcast(span)).mapInArrow(cut, _SEGMENTS).select(
        "generic_name", "segment", first_day("first").alias("first_quarter"), first_day("last").alias("last_quarter"), "reports",
        (F.col("reports") / (F.col("last") - F.col("first") + 1)).alias("quarterly_mean"))
