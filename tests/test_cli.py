"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os

from salescope.__main__ import job_names, main
from salescope.sources.tables import read_sheet


def test_lists_every_job():
    names = job_names()
    assert "top_titles" in names and "enriched_sales" in names and "current_reports" in names
    assert not any(n.startswith("_") for n in names)


def test_writes_a_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-top-titles")
    assert main(["top_titles", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_reports_take_parameters(spark, small_dir, scratch):
    out = os.path.join(scratch, "cli-on-platform")
    code = read_sheet(spark, small_dir).groupBy("platform").count().orderBy("count", ascending=False).first()["platform"]
    assert main(["top_on_platform", small_dir, "--set", f"platform={code}", "--set", "k=3", "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
