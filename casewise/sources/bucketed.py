"""Case tables bucketed on the report id, so that joins on it need no shuffle.

The tables are kept in the session's catalog, as Spark only uses buckets that it
finds there; a catalog that outlives the session keeps them for later ones. All
tables have the same number of buckets, each one sorted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.sources.store import CaseTables

KEY = "safety_report_id"


def write_bucketed(tables: CaseTables, database: str, buckets: int | None = None) -> CaseTables:
    """Write ``tables`` to the new ``database`` and read them back.

    A bucket should fit a task, so there are as many as the session has shuffle
    partitions unless ``buckets`` says otherwise."""
    spark = tables.reports.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE `{database}`")
    for name, rows in tables.as_dict().items():
        (rows.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY).format("parquet")
         .saveAsTable(f"`{database}`.`{name}`"))
    return read_bucketed(spark, database)


def read_bucketed(spark: SparkSession, database: str) -> CaseTables:
    def table(name: str) -> DataFrame:
        return spark.table(f"`{database}`.`{name}`")

    return CaseTables(table("case_reports"), table("case_patients"), table("case_drugs"), table("case_reactions"))
