"""Operator rules on small invented rows: merges, tie rules, region keys, shares, lookups."""

from __future__ import annotations

import datetime as dt
import os

from helpers import rows_of
from salescope.functions.text import region_key
from salescope.operators.latest import latest_per_key
from salescope.plans import feed
from salescope.sources.tables import REPORT_SCHEMA

T0 = dt.datetime(2020, 3, 1, 12, 0)
WEEK = dt.date(2020, 2, 17)


def report(spark, rows):
    # Made-up feed rows: (report_id, name, platform, region, week_start, units, source, reported_at).
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_region_keys(spark):
    df = spark.createDataFrame([(" eu",), ("Jp ",), ("OTHER",), ("na",), ("x",), (None,)], "r string")
    assert [r["k"] for r in df.select(region_key("r").alias("k")).collect()] == ["EU", "JP", "Other", "NA", None, None]


def test_latest_per_key_ties_go_to_the_larger_id(spark):
    df = spark.createDataFrame([("a", T0, 1, 5.0), ("a", T0, 2, 7.0), ("b", T0, 3, 1.0)], "k string, t timestamp, id long, v double")
    got = {r["k"]: (r["id"], r["v"]) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    assert got == {"a": (2, 7.0), "b": (3, 1.0)}


def test_merge_is_idempotent_and_order_free(spark, scratch):
    old = (1, "Quest", "AB", "EU", WEEK, 1.0, "retail_panel", T0)
    new = (2, "Quest", "AB", "eu ", WEEK, 2.0, "retail_panel", T0 + dt.timedelta(days=3))
    other = (3, "Quest", "AB", "JP", WEEK, 0.5, None, T0)
    odd_region = (4, "Quest", "AB", "Mars", WEEK, 9.0, None, T0)
    root = os.path.join(scratch, "op-merge")
    target, rejects = f"{root}/current", f"{root}/rejects"
    # The correction arrives before the report it replaces.
    feed.add_reports(report(spark, [new, other, odd_region]), target, rejects)
    first = rows_of(feed.read_current_reports(spark, target))
    feed.add_reports(report(spark, [old]), target, rejects)
    feed.add_reports(report(spark, [new, other, odd_region, old]), target, rejects)
    current = feed.read_current_reports(spark, target)
    assert rows_of(current) == first
    assert {(r["region"], r["report_id"], r["units"]) for r in current.collect()} == {("EU", 2, 2.0), ("JP", 3, 0.5)}
    assert [r["report_id"] for r in spark.read.parquet(rejects).distinct().collect()] == [4]
