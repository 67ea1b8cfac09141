"""Sketch-based estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salescope.plans import analytics, reports, sheet
from salescope.sources.tables import read_sheet


def test_distinct_title_estimates(spark, odd_dir):
    typed = sheet.typed_sales(read_sheet(spark, odd_dir))
    exact = {r["year"]: r["titles"] for r in reports.titles_per_year(typed).collect()}
    for r in analytics.approx_titles_per_year(typed).collect():
        e = exact[r["year"]]
        assert abs(r["titles_estimate"] - e) <= 0.05 * e
    exact_pub = {
        r["publisher"]: r["n"]
        for r in typed.where("publisher IS NOT NULL").groupBy("publisher").agg(F.count_distinct("name").alias("n")).collect()
    }
    for r in analytics.approx_distinct_titles_per_publisher(typed).collect():
        assert abs(r["titles_estimate"] - exact_pub[r["publisher"]]) <= 0.05 * exact_pub[r["publisher"]]


def test_quantiles_by_rank(spark, odd_dir):
    typed = sheet.typed_sales(read_sheet(spark, odd_dir))
    values = {}
    for r in sheet.with_global_sales(typed).where("genre IS NOT NULL AND global_sales IS NOT NULL").collect():
        values.setdefault(r["genre"], []).append(r["global_sales"])
    for r in analytics.approx_sales_quantiles_by_genre(typed).collect():
        xs = sorted(values[r["genre"]])
        n = len(xs)
        assert r["rows"] == n
        for q, got in ((0.5, r["median"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            lo = xs.index(got) + 1
            hi = n - xs[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
