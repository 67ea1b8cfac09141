"""Lateness to the microsecond, batches written again, and what a batch reads."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import rows_of
from salescope.plans import feed
from salescope.sources import storage
from salescope.sources.tables import REPORT_SCHEMA

WEEK = dt.date(2020, 3, 2)
CLOSED = dt.datetime(2020, 3, 9) + dt.timedelta(days=28)


def reports(spark, rows):
    return spark.createDataFrame([(i, "Quest", "AB", region, week, 1.0, None, at) for i, region, week, at in rows], REPORT_SCHEMA)


def test_a_report_is_late_just_after_28_days(spark):
    rows = [(1, "EU", WEEK, CLOSED), (2, "EU", WEEK, CLOSED + dt.timedelta(microseconds=1)), (3, "EU", WEEK, CLOSED + dt.timedelta(seconds=0.5))]
    assert sorted(r.report_id for r in feed.late_reports(reports(spark, rows)).collect()) == [2, 3]


def test_an_interrupted_batch_written_again_changes_nothing(spark, tmp_path):
    target, rejects = f"{tmp_path}/current", f"{tmp_path}/rejects"
    first = reports(spark, [(1, "EU", WEEK, CLOSED), (2, "Mars", WEEK, CLOSED)])
    second = reports(spark, [(3, "EU", WEEK, CLOSED + dt.timedelta(days=1)), (4, "Venus", WEEK, CLOSED)])
    feed.add_reports(first, target, rejects)
    # The second batch fails after its first write, then runs again in full.
    with pytest.raises(Exception):
        feed.add_reports(second, target, "unknown-scheme://rejects")
    feed.add_reports(second, target, rejects)
    assert [r.report_id for r in feed.read_current_reports(spark, target).collect()] == [3]
    assert sorted(r.report_id for r in spark.read.parquet(rejects).collect()) == [2, 4]
    feed.compact_current_reports(spark, target, f"{tmp_path}/new")
    assert rows_of(feed.read_current_reports(spark, f"{tmp_path}/new")) == rows_of(feed.read_current_reports(spark, target))


def test_only_the_months_asked_for_are_read(spark, tmp_path):
    target = f"{tmp_path}/current"
    feed.add_reports(reports(spark, [(i, "EU", dt.date(2020, i, 5), CLOSED) for i in range(1, 9)]), target, f"{tmp_path}/rejects")
    march = feed.read_current_reports(spark, target, [dt.date(2020, 3, 1)])
    assert [r.report_id for r in march.collect()] == [3]
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(week_month" in plan or "PartitionFilters: [(week_month" in plan


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "yarn"
        folder = None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="all executors share"):
        storage.checkpoint_root(Session())
    # Every machine may mount the same folder.
    Session.conf = {"spark.checkpoint.dir": "file:/tmp/x", "spark.sql.warehouse.dir": "file:/tmp/w"}
    assert storage.checkpoint_root(Session()) == Session.sparkContext.folder == "file:/tmp/x"
