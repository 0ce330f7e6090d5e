"""Runnable signal detection jobs of ``(spark, root)`` over the stored case tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.operators import reporting_shifts as shifts
from casewise.operators import signals
from casewise.sources.store import read_case_tables


def disproportionality_signals(spark: SparkSession, root: str) -> DataFrame:
    return signals.disproportionality_signals(read_case_tables(spark, root))


def emerging_signals(spark: SparkSession, root: str) -> DataFrame:
    return signals.emerging_signals(read_case_tables(spark, root))


def reporting_shifts(spark: SparkSession, root: str) -> DataFrame:
    return shifts.reporting_shifts(read_case_tables(spark, root))
