"""Reports of made-up fetches, and why each fetch stopped."""

from __future__ import annotations

import datetime
import json

from casewise import schemas
from casewise.plans import loading


def test_reports_and_stops_of_fetches(spark, tmp_path):
    def page(*ids: str) -> str:
        return json.dumps({"meta": {}, "results": [{"safetyreportid": i} for i in ids]})

    attempts = [
        (1, 0, 1, 429, "{}"), (1, 0, 2, 200, page("a", "b")), (1, 1, 1, 200, page("c")), (1, 2, 1, 200, page()), (1, 3, 1, 200, page("x")),
        (2, 0, 1, 200, page("d")), (2, 0, 2, 200, page("y")), (2, 1, 1, None, None), (2, 2, 1, 200, page("x")),
        (3, 0, 1, 404, "{}"), *[(4, p, 1, 200, page(f"p{p}")) for p in range(12)], (5, 0, 1, 200, page("e"))]
    now = datetime.datetime(2024, 1, 1)
    spark.createDataFrame([(f, 7, p, a, status, now, body) for f, p, a, status, body in attempts], schemas.API_PAGES).write.parquet(
        f"{tmp_path}/api_pages.parquet")
    found = loading.unnest_api_pages(spark, str(tmp_path), f"{tmp_path}/stops").collect()
    assert {(r.fetch_id, r.position, r.safety_report_id) for r in found} == {
        (1, 0, "a"), (1, 1, "b"), (1, 100, "c"), (2, 0, "d"), (5, 0, "e"), *((4, 100 * p, f"p{p}") for p in range(10))}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/stops").collect()} == {
        (1, 2, "empty"), (2, 1, "failed"), (3, 0, "empty"), (4, 10, "cap"), (5, 1, "missing")}
