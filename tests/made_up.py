"""Small tables for tests, made up of the given columns."""

from __future__ import annotations

from casewise import schemas


def table(spark, name: str, rows: list[dict]):
    schema = schemas.TABLE_SCHEMAS[name]
    made = spark.createDataFrame([], schema)
    if not rows:
        return made
    columns = {c: schema[c].dataType.simpleString() for c in rows[0]}
    given = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {t}" for c, t in columns.items()))
    return made.unionByName(given, allowMissingColumns=True)
