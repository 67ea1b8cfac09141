"""Replacing the stored sheet by a new edition, and what changed between the two."""

from __future__ import annotations

import uuid

from salescope.plans import analytics


def row(name, publisher="Acme", rank="1"):
    return (rank, name, "AB", "2001", None, publisher, "0.10", None, "0.00", "0.20", "0.30")


def test_exclusive_titles_count_rows_without_a_platform(spark):
    rows = [("Moss", "AB", 1), ("Moss", None, 5), ("Fern", None, 2), ("Reed", "AB", 1), ("Reed", "CD", 1)]
    typed = spark.createDataFrame(rows, "name string, platform string, n int").selectExpr(
        "name", "platform", *(f"CAST({'n' if r == 'na' else 0} AS DECIMAL(18,2)) AS {r}_sales" for r in ("na", "eu", "jp", "other"))
    )
    assert [(r.platform, r.exclusives, float(r.exclusive_sales)) for r in analytics.platform_exclusives(typed).collect()] == [("AB", 1, 6.0)]
