"""Lifetime forecasts beat simple guesses and never look at a release's own later weeks."""

from __future__ import annotations

import os
import statistics

from pyspark.sql import functions as F

from salescope import jobs
from salescope.plans import feed
from salescope.sources import read_reports


def test_forecast_beats_early_units_and_the_median(spark, data_dir):
    rows = jobs.lifetime_units_forecast(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert all(r.forecast_units is not None for r in rows)
    known = [r for r in rows if r.early_units is not None and r.total_units is not None]
    median = statistics.median(r.total_units for r in known)
    error = sum(abs(r.forecast_units - r.total_units) for r in known)
    assert error < sum(abs(r.early_units - r.total_units) for r in known)
    assert error < sum(abs(median - r.total_units) for r in known)


def test_later_weeks_do_not_change_the_own_forecast(spark, small_dir):
    current = feed.current_reports(read_reports(spark, small_dir)).where("name is not null and platform is not null").cache()
    before = {(r.name, r.platform): r for r in feed.lifetime_units_forecast(current).collect()}
    one = max(before.values(), key=lambda r: (r.total_units or 0) - (r.early_units or 0))
    own = (F.col("name") == one.name) & (F.col("platform") == one.platform)
    later = own & (F.datediff("week_start", F.lit(one.first_week)) >= 28)
    changed = current.withColumn("units", F.when(later, F.col("units") * 1000 + 5).otherwise(F.col("units")))
    for feed_rows in (changed, current.where(~later)):
        after = {(r.name, r.platform): r for r in feed.lifetime_units_forecast(feed_rows).collect()}[one.name, one.platform]
        assert (after.early_units, after.forecast_units) == (one.early_units, one.forecast_units)
        assert after.total_units != one.total_units


def test_no_reports_and_a_single_release(spark):
    schema = "name string, platform string, region string, week_start date, units double"
    assert feed.lifetime_units_forecast(spark.createDataFrame([], schema)).count() == 0
    one = spark.sql("select 'a' name, 'b' platform, 'NA' region, date'2020-01-06' week_start, 3.0d units")
    assert feed.lifetime_units_forecast(one).first().forecast_units == 3.0
