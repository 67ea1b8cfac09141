"""Learned models beat trivial baselines on held-out rows, and so does the forecast on later weeks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope import jobs
from salescope.plans import feed, models, sheet
from salescope.sources.tables import read_sheet


def test_sales_model_beats_the_mean(spark, data_dir):
    typed = sheet.typed_sales(read_sheet(spark, f"{data_dir}/sf0.01"))
    scored = models.predict_release_sales(typed).where(F.col("global_sales").isNotNull())
    train_mean = scored.where(~F.col("held_out")).agg(F.avg(F.log1p(F.col("global_sales").cast("double")))).first()[0]
    held = scored.where(F.col("held_out")).select(
        F.log1p(F.col("global_sales").cast("double")).alias("y"), F.log1p("predicted_sales").alias("p")
    )
    stats = held.agg(
        F.avg((F.col("y") - F.col("p")) ** 2).alias("model"), F.avg((F.col("y") - F.lit(train_mean)) ** 2).alias("mean")
    ).first()
    assert stats["model"] < stats["mean"]


def test_genre_model_beats_the_majority(spark, data_dir):
    scored = jobs.genre_from_title(spark, f"{data_dir}/sf0.01")
    held = scored.where(F.col("held_out") & F.col("genre").isNotNull())
    accuracy = held.agg(F.avg((F.col("genre") == F.col("predicted_genre")).cast("double"))).first()[0]
    counts = held.groupBy("genre").count().orderBy(F.desc("count")).first()
    assert accuracy > counts["count"] / held.count()


def test_genres_of_unseen_titles(spark, data_dir):
    rows = jobs.genre_from_title_accuracy(spark, f"{data_dir}/sf0.01").collect()
    known = spark.read.parquet(f"{data_dir}/sf0.01/store_listings.parquet").where("genre is not null")
    assert {r.genre: r.listings for r in rows} == {r.genre: r["count"] for r in known.groupBy("genre").count().collect()}
    assert sum(r.correct for r in rows) > max(r.listings for r in rows)
    assert [r.listings for r in rows if r.baseline_accuracy == 1] == [max(r.listings for r in rows)]


def test_clusters_reduce_spread(spark, data_dir):
    typed = sheet.typed_sales(read_sheet(spark, f"{data_dir}/sf0.01"))
    out = models.publisher_region_clusters(typed, k=4).toPandas()
    cols = ["share_na", "share_eu", "share_jp", "share_other"]
    assert out["publisher"].is_unique and out["cluster"].nunique() <= 4
    total = ((out[cols] - out[cols].mean()) ** 2).to_numpy().sum()
    within = sum(((g[cols] - g[cols].mean()) ** 2).to_numpy().sum() for _, g in out.groupby("cluster"))
    assert within < total


def test_forecast_of_running_and_ended_series(spark):
    # Made-up weekly series: one runs to the end of the feed, one only has returns, one ended early.
    weeks = [dt.date(2020, 1, 6) + dt.timedelta(days=7 * i) for i in range(20)]
    rows = [("AB", "NA", w, 4.0 + i % 2) for i, w in enumerate(weeks)] + [("AB", "EU", w, -1.0) for w in weeks] + [("CD", "NA", w, 9.0) for w in weeks[:8]]
    weekly = spark.createDataFrame(rows, "platform string, region string, week_start date, units double")
    got = {(r.platform, r.region, r.week_start): r.forecast_units for r in feed.weekly_units_forecast(weekly).collect()}
    ahead = [weeks[-1] + dt.timedelta(days=7 * i) for i in range(1, 5)]
    assert got == pytest.approx({("AB", region, w): units * feed.WEEKLY_DECAY**i for region, units in (("NA", 5.0), ("EU", 0.0)) for i, w in enumerate(ahead, 1)})


def test_forecast_beats_repeating_the_last_value(spark, data_dir):
    rows = jobs.weekly_units_forecast_accuracy(spark, f"{data_dir}/sf0.01").collect()
    assert sum(r.weeks * r.forecast_error for r in rows) < sum(r.weeks * r.baseline_error for r in rows)
