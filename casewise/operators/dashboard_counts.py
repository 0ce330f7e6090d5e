"""Dashboard figures per catalog drug, kept up to date without recounting stored reports.

The counts lie in a table of changes. Its first change holds the counts of the
tables as they were, every load run adds those of the reports that it brought, and
every purge takes back those of the reports that it removed. All figures are counts
of reports or of pairs within a report, so the changes add up to a full recount.

A report and its child rows come and go together, as loads and purges leave them;
rows of a report that is not stored count nowhere. The catalog is fixed at the
first change: another one needs a new table. A change written again replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.text import pct_half_up
from casewise.operators.matching import report_matches
from casewise.session import reliable_checkpoint
from casewise.sources.store import CaseStore, CaseTables

#: Order of changes: the run (-1 for what was there before any), then the purges after it, from 1.
CHANGE = ["run", "purge"]
KPIS = ["total_reports", "serious_reports", "death_reports"]
#: A row without ``reaction_term`` has the report counts of a slug, one with it the pairs ``n`` of the term.
SCHEMA = "slug string, reaction_term string, total_reports long, serious_reports long, death_reports long, n long, run long, purge int"


def count_reports(tables: CaseTables, catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Counts of the reports in ``tables`` for each of ``changes`` (run, purge).

    ``tables.reports`` tells by its column ``run`` which change a report belongs to.
    Every change has a row for every slug, even if nothing matches.
    """
    reports = tables.reports.select("safety_report_id", "run", "serious", "serious_death")
    matches = reliable_checkpoint(
        report_matches(tables.drugs, tables.reports, catalog).join(reports, "safety_report_id"))
    counted = matches.groupBy("run", "slug").agg(
        F.count(F.lit(1)).alias(KPIS[0]), F.count_if("serious").alias(KPIS[1]), F.count_if("serious_death").alias(KPIS[2]))
    # one array of slugs: a catalog is short
    slugs = catalog.agg(F.sort_array(F.collect_set("slug")).alias("slugs"))
    every = changes.join(F.broadcast(slugs)).select(*CHANGE, F.explode("slugs").alias("slug"))
    reactions = tables.reactions.where(F.col("reaction_term").isNotNull()).select("safety_report_id", "reaction_term")
    pairs = matches.where("w > 0").join(reactions, "safety_report_id").groupBy("run", "slug", "reaction_term").agg(
        F.sum("w").alias("n")).join(changes, "run")
    return every.join(counted, ["run", "slug"], "left").fillna(0, KPIS).unionByName(pairs, allowMissingColumns=True)


class DashboardCounts:
    """The table of changes in ``folder``, for the drugs of ``catalog``."""

    def __init__(self, folder: str, catalog: DataFrame):
        self.folder = folder
        self.catalog = catalog
        self.spark = catalog.sparkSession

    def changes(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.folder)

    def _write(self, rows: DataFrame) -> None:
        (rows.select(*[c.split()[0] for c in SCHEMA.split(", ")]).hint("rebalance", *CHANGE)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*CHANGE).parquet(self.folder))

    def _change(self, run: int, purge: int) -> DataFrame:
        return self.spark.range(1).select(F.lit(run).cast("long").alias("run"), F.lit(purge).alias("purge"))

    def start(self, tables: CaseTables) -> None:
        """Count the tables as they are; the only time that all reports are read."""
        self._write(count_reports(_of_run(tables, -1), self.catalog, self._change(-1, 0)))

    def add_runs(self, store: CaseStore) -> None:
        """Add the reports of all complete runs of ``store`` since the last change, reading no others."""
        last = self.changes().agg(F.max("run")).first()[0]
        runs = reliable_checkpoint(store.complete_run_ids().where(F.col("etl_run_id") > last).select(
            F.col("etl_run_id").alias("run"), F.lit(0).alias("purge")))
        new = store.tables_after(last)
        reports = new.reports.withColumn("run", F.col("etl_run_id"))
        self._write(count_reports(CaseTables(reports, new.patients, new.drugs, new.reactions), self.catalog, runs))

    def take_back(self, tables: CaseTables, ids: DataFrame) -> None:
        """Take back the reports ``ids`` (column ``safety_report_id``) that a purge removes from ``tables``.

        Counts may fall here, so every term gets a row, changed or not: the top
        reactions after a purge can then be told from the rows since.
        """
        run, purge = self.changes().agg(F.max(F.struct(*CHANGE))).first()[0]
        gone = ids.select("safety_report_id").distinct()
        removed = tables.map(lambda df: df.join(gone, "safety_report_id", "left_semi"))
        counts = count_reports(_of_run(removed, run), self.catalog, self._change(run, purge + 1))
        minus = counts.select("slug", "reaction_term", *[(-F.coalesce(c, F.lit(0))).alias(c) for c in [*KPIS, "n"]])
        known = self.changes().select("slug", "reaction_term", *[F.lit(0).cast("long").alias(c) for c in [*KPIS, "n"]])
        total = minus.unionByName(known).groupBy("slug", "reaction_term").agg(*[F.sum(c).alias(c) for c in [*KPIS, "n"]])
        self._write(reliable_checkpoint(total.join(F.broadcast(self._change(run, purge + 1)))))

    def history(self) -> DataFrame:
        """(run, purge, slug) with the figures as they stood after each change.

        Between two purges the pairs of a term only grow, so the largest number that
        any term has reached since the last purge is that of the top reaction.
        """
        changes = self.changes()
        in_order = [F.col(c) for c in CHANGE]
        running = Window.partitionBy("slug").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
        reports = changes.where(F.col("reaction_term").isNull()).select(
            *CHANGE, "slug", *[F.sum(c).over(running).alias(c) for c in KPIS],
            F.sum(F.when(F.col("purge") > 0, 1).otherwise(0)).over(running).alias("purges"))
        so_far = Window.partitionBy("slug", "reaction_term").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
        terms = changes.where(F.col("reaction_term").isNotNull()).select(
            *CHANGE, "slug", "reaction_term", F.sum("n").over(so_far).alias("n"))
        best = terms.where("n > 0").groupBy(*CHANGE, "slug").agg(F.min(F.struct(-F.col("n"), "reaction_term")).alias("best"))
        since_purge = Window.partitionBy("slug", "purges").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
        top = reports.join(best, [*CHANGE, "slug"], "left").withColumn("top", F.min("best").over(since_purge))
        return top.select(
            *CHANGE, "slug", *KPIS, pct_half_up(F.col("serious_reports"), F.col("total_reports")).alias("pct_serious"),
            F.col("top.reaction_term").alias("top_reaction"), (-F.col("top.col1")).alias("top_reaction_n"))


def _of_run(tables: CaseTables, run: int) -> CaseTables:
    reports = tables.reports.withColumn("run", F.lit(run).cast("long"))
    return CaseTables(reports, tables.patients, tables.drugs, tables.reactions)
