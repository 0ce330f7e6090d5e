"""Adverse-event case report analytics on Spark.

The package lands raw case reports (nested JSON), normalizes and deduplicates
them into report, patient, drug and reaction tables with an audited,
incremental load, and computes drug-safety analytics over the stored tables.
Every job is a DataFrame plan: nothing is collected to the driver except
single-row scalars such as the next run id.

Layout:

- ``functions``: column expressions (JSON text forms, cleaning rules, title case).
- ``sources``: table readers and writers, the landed-record scan, the paged
  fetch log, the search selection, raw archives and the database export.
- ``operators``: normalization, classification and load steps, analytics,
  data-quality audits and the model and graph jobs.
- ``plans``: runnable jobs of ``(spark, root)`` that read a folder of tables.
- ``streaming``: Structured Streaming versions of the landing jobs.
"""

from casewise.sources.store import CaseTables, read_case_tables

__all__ = ["CaseTables", "read_case_tables"]
