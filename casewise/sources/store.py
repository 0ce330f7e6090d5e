"""Reading and writing the stored case tables.

Tables live as Parquet under one root folder, one ``<name>.parquet`` entry per
table, and are always read with their declared schema so that a missing or
retyped column fails loudly instead of being inferred.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casewise import schemas
from casewise.session import reliable_checkpoint

#: A store's own run log also tells which batch a run loads.
RUN_LOG = StructType([*schemas.LOAD_RUNS.fields, StructField("batch_id", LongType())])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class CaseTables:
    """The four stored case tables, keyed by ``safety_report_id``."""

    reports: DataFrame
    patients: DataFrame
    drugs: DataFrame
    reactions: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "case_reports": self.reports,
            "case_patients": self.patients,
            "case_drugs": self.drugs,
            "case_reactions": self.reactions,
        }

    def map(self, fn) -> "CaseTables":
        return CaseTables(**{f.name: fn(getattr(self, f.name)) for f in fields(self)})


def read_case_tables(spark: SparkSession, root: str) -> CaseTables:
    return CaseTables(
        reports=read_table(spark, root, "case_reports"),
        patients=read_table(spark, root, "case_patients"),
        drugs=read_table(spark, root, "case_drugs"),
        reactions=read_table(spark, root, "case_reactions"),
    )


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "drug_catalog")


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_runs")


class CaseStore:
    """A writable store of the five tables over an optional read-only base.

    The store's own rows live under ``root/<table>/etl_run_id=<id>/`` as Parquet.
    Its run log gets a ``started`` row when a run opens and a second row when the
    run closes, which then counts. Readers only see own rows whose run is
    complete, so a load that stops midway stays invisible. Run ids are never used
    twice. ``base`` is a folder of tables in the flat layout (``<name>.parquet``)
    that the store reads as already stored and never changes. One load at a time
    may write to a store.
    """

    TABLES = ("case_reports", "case_patients", "case_drugs", "case_reactions", "load_runs")

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        for name in self.TABLES + ("quarantine",):
            path = self._own_path(name)
            if not self._exists(path):
                self._empty(name).write.mode("overwrite").partitionBy("etl_run_id").parquet(path)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def _own_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema(self, name: str):
        return {"quarantine": schemas.QUARANTINE, "load_runs": RUN_LOG}.get(name) or schemas.TABLE_SCHEMAS[name]

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], self._schema(name))

    def _own(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(self._own_path(name))

    def complete_run_ids(self) -> DataFrame:
        return self._own("load_runs").where(F.col("status") == "complete").select("etl_run_id")

    def own_runs(self) -> DataFrame:
        """The store's own runs as they stand, each with the batch that it loads."""
        rest = [c for c in RUN_LOG.fieldNames() if c != "etl_run_id"]
        latest = self._own("load_runs").groupBy("etl_run_id").agg(
            F.max_by(F.struct(*rest), F.col("status") != "started").alias("run")
        )
        return latest.select("etl_run_id", "run.*")

    def runs(self) -> DataFrame:
        own = self.own_runs().drop("batch_id")
        return read_table(self.spark, self.base, "load_runs").unionByName(own) if self.base else own

    def table(self, name: str) -> DataFrame:
        """Stored rows of ``name``: the base rows plus own rows of completed runs."""
        if name == "load_runs":
            return self.runs()
        own = self._own(name).join(self.complete_run_ids(), "etl_run_id", "left_semi")
        own = own.select(*self._schema(name).fieldNames())
        return read_table(self.spark, self.base, name).unionByName(own) if self.base else own

    def tables(self) -> CaseTables:
        return CaseTables(
            reports=self.table("case_reports"),
            patients=self.table("case_patients"),
            drugs=self.table("case_drugs"),
            reactions=self.table("case_reactions"),
        )

    def tables_after(self, run_id: int) -> CaseTables:
        """Rows of the store's own complete runs with a higher id; those of earlier runs are not read."""
        complete = self.complete_run_ids()
        return CaseTables(*[
            self._own(name).where(F.col("etl_run_id") > run_id).join(complete, "etl_run_id", "left_semi")
            for name in self.TABLES[:4]])

    def quarantined(self) -> DataFrame:
        return self._own("quarantine").join(self.complete_run_ids(), "etl_run_id", "left_semi")

    def max_run_id(self) -> int:
        """Highest run id in the run log or in any own data partition (-1 if none)."""
        ids = [self.runs().select("etl_run_id")] + [
            self._own(n).select("etl_run_id") for n in ("case_reports", "case_patients", "case_drugs",
                                                           "case_reactions", "quarantine")
        ]
        union = ids[0]
        for df in ids[1:]:
            union = union.unionByName(df)
        value = union.agg(F.max("etl_run_id")).first()[0]
        return -1 if value is None else int(value)

    def append(self, name: str, df: DataFrame) -> None:
        """Write ``df`` under its etl_run_id partitions, replacing partitions of
        the same run ids. Rows are brought together by run, so that a run has few
        files; Spark splits the large runs over several tasks."""
        (
            df.select(*self._schema(name).fieldNames())
            .hint("rebalance", "etl_run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("etl_run_id")
            .parquet(self._own_path(name))
        )

    def log_runs(self, runs: DataFrame) -> None:
        """Add the opening or closing rows of runs to the log."""
        runs.select(*RUN_LOG.fieldNames()).coalesce(1).write.mode("append").partitionBy("etl_run_id").parquet(
            self._own_path("load_runs")
        )

    def fail_open_runs(self) -> None:
        """Close the runs that a stopped load left open, as runs that ended in an error."""
        left_open = reliable_checkpoint(self.own_runs().where(F.col("status") == "started"))
        self.log_runs(
            left_open.withColumns({
                "status": F.lit("error"),
                "error_message": F.lit("the load stopped before this run was complete"),
                "completed_at": F.current_timestamp(),
            })
        )

    def reset(self) -> "CaseStore":
        """A store in a new folder with all five tables empty and no base."""
        return CaseStore(self.spark, f"{self.root}-{uuid.uuid4().hex[:12]}", base=None)
