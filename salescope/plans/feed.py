"""The weekly regional sales feed (``sales_reports``).

Reports arrive in order, are sometimes resent (identical copies sharing a
``report_id``) and are sometimes corrected later (a new ``report_id`` with a
later ``reported_at``). The *current* report of a release, region and week is
the one reported last, ties to the larger id. Regions are matched after
trimming and case folding; unrecognised regions are kept aside.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.measures import ratio, row_total
from salescope.functions.text import REGIONS, fold, region_key
from salescope.operators.latest import dedupe_by_id, latest_per_key
from salescope.sources.tables import REPORT_COLUMNS

RELEASE_WEEK = ("name", "platform", "region", "week_start")
PRECEDENCE = ("reported_at", "report_id")
CURRENT_COLUMNS = ("name", "platform", "region", "week_start", "units", "source", "report_id", "reported_at")
PARTITION_COLUMN = "week_month"
DAY_MICROS = 86_400_000_000
_CURRENT_SCHEMA = (
    "name string, platform string, region string, week_start date, units double, source string, report_id long, reported_at timestamp"
)
LATE_AFTER_DAYS = 28
STALLED_AFTER_DAYS = 28


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per ``report_id`` (resent copies dropped), columns unchanged."""
    return dedupe_by_id(reports, "report_id").select(*REPORT_COLUMNS)


def with_region_key(reports: DataFrame) -> DataFrame:
    """Replace ``region`` by its canonical spelling (NULL when unrecognised)."""
    return reports.withColumn("region", region_key("region"))


def current_reports(reports: DataFrame) -> DataFrame:
    """The current report per release, recognised region and week.

    Resent copies need no separate pass: they tie on every column, so the
    latest-per-key aggregate keeps one of them.
    """
    keyed = with_region_key(reports).where(F.col("region").isNotNull())
    return latest_per_key(keyed, RELEASE_WEEK, PRECEDENCE).select(*CURRENT_COLUMNS)


def unrecognised_reports(reports: DataFrame) -> DataFrame:
    """Reports whose region is missing or not one of the four regions, once per id."""
    return dedupe_reports(reports).where(region_key("region").isNull())


def add_reports(updates: DataFrame, target_path: str, rejects_path: str) -> None:
    """Add a batch of reports to the current-report table at ``target_path``.

    The table only ever grows: the batch's own current reports are appended under the
    month of their week, and ``read_current_reports`` picks the latest of each key. So
    a write that fails loses nothing, adding the same or older reports again changes
    nothing that is read, and a batch costs as much as its own rows. Reports with
    unrecognised regions are appended to ``rejects_path``.
    """
    by_month = current_reports(updates).withColumn(PARTITION_COLUMN, F.trunc("week_start", "month"))
    # Contiguous week ranges per task: each task writes into few month folders.
    by_month.repartitionByRange("week_start", "name").write.mode("append").partitionBy(PARTITION_COLUMN).parquet(target_path)
    unrecognised_reports(updates).write.mode("append").parquet(rejects_path)


def read_current_reports(spark: SparkSession, path: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    """The current reports in a table that ``add_reports`` fills, all or those of some months.

    ``months`` are first days of months; only their folders are read.
    """
    rows = spark.read.schema(f"{_CURRENT_SCHEMA}, {PARTITION_COLUMN} date").parquet(path)
    if months is not None:
        rows = rows.where(F.col(PARTITION_COLUMN).isin(list(months)))
    return latest_per_key(rows.select(*CURRENT_COLUMNS), RELEASE_WEEK, PRECEDENCE).select(*CURRENT_COLUMNS)


def compact_current_reports(spark: SparkSession, path: str, new_path: str) -> None:
    """Write the current reports of ``path`` as a new table without replaced ones; the old one stays."""
    rows = read_current_reports(spark, path).withColumn(PARTITION_COLUMN, F.trunc("week_start", "month"))
    rows.repartitionByRange("week_start", "name").write.partitionBy(PARTITION_COLUMN).parquet(new_path)


def weekly_platform_region_totals(current: DataFrame) -> DataFrame:
    """Units (returns included) and report count per platform, region and week."""
    return current.groupBy("platform", "region", "week_start").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("reports")
    )


def is_late(days: int = LATE_AFTER_DAYS) -> F.Column:
    """Whether a report arrived more than ``days`` days after its week ended."""
    return micros_after_week() > days * DAY_MICROS


def micros_after_week() -> F.Column:
    """Microseconds from the end of a report's week (``week_start`` + 7 days, 00:00 UTC) to its arrival."""
    return F.unix_micros("reported_at") - (F.unix_date("week_start").cast("long") + 7) * DAY_MICROS


def late_reports(reports: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Reports arriving more than ``days`` days after their week ended, with whole days late."""
    return (
        dedupe_reports(reports)
        .where(is_late(days))
        .select(
            "report_id",
            "name",
            "platform",
            "region",
            "week_start",
            "reported_at",
            F.floor(micros_after_week() / DAY_MICROS).cast("int").alias("days_late"),
        )
    )


def superseded_reports(reports: DataFrame) -> DataFrame:
    """Reports that are not the current one of their release, region and week."""
    keyed = with_region_key(dedupe_reports(reports)).where(F.col("region").isNotNull())
    current = latest_per_key(keyed, RELEASE_WEEK, PRECEDENCE).select(
        *RELEASE_WEEK, F.col("report_id").alias("superseded_by"), F.col("units").alias("current_units")
    )
    return (
        keyed.join(current, list(RELEASE_WEEK))
        .where(F.col("report_id") != F.col("superseded_by"))
        .select("report_id", *RELEASE_WEEK, "units", "superseded_by", "current_units")
    )


def report_history(reports: DataFrame) -> DataFrame:
    """Every report that was ever current, with the period in which it was.

    Columns of ``current_reports``, ``known_from`` (its arrival) and ``known_until`` (the arrival of the
    report that replaced it, exclusive; NULL while it is current). One that was replaced at the moment of
    its arrival was never current.
    """
    keyed = with_region_key(dedupe_reports(reports)).where(F.col("region").isNotNull() & F.col("reported_at").isNotNull())
    following = F.lead("reported_at").over(Window.partitionBy(*RELEASE_WEEK).orderBy(*PRECEDENCE))
    periods = keyed.select(*CURRENT_COLUMNS, F.col("reported_at").alias("known_from"), following.alias("known_until"))
    return periods.where(F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from")))


def next_new_year(moment: str) -> F.Column:
    """The calendar year whose 1 January, 00:00 UTC, is the first at or after a timestamp."""
    before = F.unix_micros(moment) - 1
    return F.year(F.date_from_unix_date(((before - F.pmod(before, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int"))) + 1


def reports_as_of(history: DataFrame, last_year: int | None) -> DataFrame:
    """Each platform's units per calendar year as they were known at every New Year up to ``last_year``.

    ``history`` comes from ``report_history``. Reports that were current at the same New Years are
    summed up first, so a report is not repeated for every year since: what is repeated is
    one row per platform, year and span of New Years.
    """
    spans = (
        history.select("platform", "units", F.year("week_start").alias("y"), next_new_year("known_from").alias("first"), next_new_year("known_until").alias("until"))
        .withColumn("last", F.coalesce(F.col("until") - 1, F.lit(last_year).cast("int")))
        .where("first <= last")
        .groupBy("platform", "y", "first", "last")
        .agg(F.count(F.lit(1)).alias("reports"), F.sum("units").alias("units"))
    )
    new_year = lambda y: F.make_date(y, F.lit(1), F.lit(1))
    return (
        spans.withColumn("known", F.explode(F.sequence("first", "last")))
        .groupBy(new_year(F.col("known")).alias("as_of"), "platform", new_year(F.col("y")).alias("year"))
        .agg(F.sum("reports").alias("reports"), F.sum("units").alias("units"))
    )


def release_totals_from_reports(current: DataFrame) -> DataFrame:
    """Current units rolled up per release and calendar year, one column per region."""
    names = ("na_units", "eu_units", "jp_units", "other_units")
    by_region = [F.sum(F.when(F.col("region") == r, F.col("units"))).alias(n) for r, n in zip(REGIONS, names, strict=True)]
    return current.groupBy("name", "platform", F.trunc("week_start", "year").alias("year")).agg(
        *by_region, F.sum("units").alias("global_units")
    )


def sheet_keys(typed: DataFrame) -> DataFrame:
    """Typed rows with the match key of a release: folded name plus exact platform."""
    return typed.where(F.col("name").isNotNull() & F.col("platform").isNotNull()).withColumn("name_key", fold("name"))


def reports_vs_sheet(current: DataFrame, typed: DataFrame) -> DataFrame:
    """Per release known to both sides: the sheet's worldwide sales and the feed's units."""
    sheet = (
        sheet_keys(typed)
        .withColumn("_g", row_total())
        .groupBy("name_key", "platform")
        .agg(F.sum("_g").cast("double").alias("sheet_sales"))
    )
    feed = (
        current.withColumn("name_key", fold("name"))
        .groupBy("name_key", "platform")
        .agg(F.sum("units").alias("feed_units"))
    )
    return sheet.join(feed, ["name_key", "platform"]).select(
        "name_key", "platform", "sheet_sales", "feed_units", (F.col("feed_units") - F.col("sheet_sales")).alias("difference")
    )


def unmatched_reports(current: DataFrame, typed: DataFrame) -> DataFrame:
    """Releases in the feed whose match key no sheet row has, with their current reports."""
    keys = sheet_keys(typed).select("name_key", "platform").distinct()
    counted = current.groupBy("name", "platform").agg(F.count(F.lit(1)).alias("reports"))
    return (
        counted.withColumn("name_key", fold("name"))
        .join(keys, ["name_key", "platform"], "left_anti")
        .select("name", "platform", "reports")
    )


def weekly_release_units(current: DataFrame) -> DataFrame:
    """Units per release and week over all regions (NULL when all are NULL)."""
    return current.groupBy("name", "platform", "week_start").agg(F.sum("units").alias("units"))


def first_week_sales(current: DataFrame) -> DataFrame:
    """Per release: first reported week, that week's units and the number of weeks reported."""
    weekly = weekly_release_units(current)
    return weekly.groupBy("name", "platform").agg(
        F.min(F.struct("week_start", "units")).alias("_first"), F.count(F.lit(1)).alias("weeks")
    ).select(
        "name",
        "platform",
        F.col("_first.week_start").alias("first_week"),
        F.col("_first.units").alias("first_week_units"),
        "weeks",
    )


def release_sales_curve(current: DataFrame) -> DataFrame:
    """Per release and week: weeks since its first week, units and the running total."""
    weekly = weekly_release_units(current)
    release = Window.partitionBy("name", "platform")
    upto = release.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        "name",
        "platform",
        "week_start",
        F.floor(F.datediff("week_start", F.min("week_start").over(release)) / 7).cast("int").alias("week_number"),
        "units",
        F.sum("units").over(upto).alias("cumulative_units"),
    )


def release_sales_curve_by_genre(curve: DataFrame, typed: DataFrame) -> DataFrame:
    """Mean units of a genre's releases by weeks since their first reported week.

    ``curve`` holds rows of ``release_sales_curve``. A release takes the genre that most
    of its sheet rows have, ties to the smallest; releases without one are left out.
    Weeks without known units do not count, so ``releases`` may be 0.
    """
    release = ["name_key", "platform"]
    counted = sheet_keys(typed).where("genre is not null").groupBy(*release, "genre").agg(F.count(F.lit(1)).alias("_n"))
    genres = counted.groupBy(*release).agg(F.min(F.struct(-F.col("_n"), "genre"))["genre"].alias("genre"))
    return (
        curve.withColumn("name_key", fold("name"))
        .join(genres, release)
        .groupBy("genre", "week_number")
        .agg(F.count("units").alias("releases"), F.avg("units").alias("average_units"))
    )


def reporting_completeness(reports: DataFrame) -> DataFrame:
    """How much of the finally reported units is known n weeks after a sales week ends.

    One row per ``weeks_after`` from 0 until every report has arrived: the reports that
    were current then, their ``known_units`` and the ``share`` of the last row's. A report
    counts from its arrival until the next one of its release, region and week, so each
    adds one gain and one loss, and only sums per number of weeks are put in order.
    """
    arrived = F.greatest(F.ceil(micros_after_week() / (7 * DAY_MICROS)), F.lit(0)).cast("int")
    versions = Window.partitionBy(*RELEASE_WEEK).orderBy(*PRECEDENCE)
    keyed = with_region_key(dedupe_reports(reports)).where("region is not null").withColumn("_from", arrived)
    states = keyed.select("units", "_from", F.lead("_from").over(versions).alias("_until"))
    sign = F.col("_change.sign")
    changes = (
        states.select("units", F.explode(F.array(F.struct(F.col("_from").alias("week"), F.lit(1).alias("sign")), F.struct(F.col("_until").alias("week"), F.lit(-1).alias("sign")))).alias("_change"))
        .groupBy(F.col("_change.week").alias("weeks_after"))
        .agg(F.sum(sign).alias("_reports"), F.sum(F.when(F.col("units").isNotNull(), sign)).alias("_known"), F.sum(F.col("units") * sign).alias("_units"))
        .where("weeks_after is not null")
    )
    weeks = changes.agg(F.explode(F.sequence(F.lit(0), F.coalesce(F.max("weeks_after"), F.lit(0)))).alias("weeks_after"))
    # A row per week of delay: a few hundred at most, whatever the number of reports.
    upto = Window.orderBy("weeks_after").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0))
    known = weeks.join(changes, "weeks_after", "left").select(
        "weeks_after", total("_reports").alias("reports"), F.when(total("_known") > 0, total("_units")).alias("known_units")
    )
    final = F.last("known_units").over(Window.orderBy("weeks_after").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.withColumn("share", ratio(F.col("known_units"), final))


#: Units of a platform and region fall by about this factor each week once its latest releases are out.
WEEKLY_DECAY = 0.9


def _blocks(weekly: DataFrame) -> DataFrame:
    """Reported weekly units, cut into blocks of four weeks back from the feed's last week (``_block`` 0).

    ``_step`` is the place of a week in its block, 1 to 4.
    """
    last = weekly.agg(F.max("week_start").alias("_last"))
    age = F.floor(F.datediff("_last", "week_start") / 7).cast("int")
    return (
        weekly.crossJoin(F.broadcast(last))
        .where("units is not null")
        .select("*", F.floor(age / 4).cast("int").alias("_block"), (4 - age % 4).alias("_step"))
    )


def _decayed(units: str, steps: str) -> F.Column:
    return F.greatest(F.col(units), F.lit(0.0)) * F.pow(F.lit(WEEKLY_DECAY), F.col(steps))


def weekly_units_forecast(weekly: DataFrame, horizon: int = 4) -> DataFrame:
    """Forecast units for the ``horizon`` weeks after the feed's last week.

    ``weekly`` holds rows of ``weekly_platform_region_totals``. Sales fall from week to
    week after a release, so the last known units (returns count as 0) are carried on
    with ``WEEKLY_DECAY``. Platforms and regions without units in the last four weeks
    have ended and get no forecast.
    """
    latest = _blocks(weekly).where("_block = 0").groupBy("platform", "region", "_last").agg(F.max_by("units", "week_start").alias("_latest"))
    return latest.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead")).select(
        "platform",
        "region",
        F.date_add("_last", F.col("weeks_ahead") * 7).alias("week_start"),
        "weeks_ahead",
        _decayed("_latest", "weeks_ahead").alias("forecast_units"),
    )


def weekly_units_forecast_accuracy(weekly: DataFrame) -> DataFrame:
    """Error of the forecast on every reported week, beside repeating the last known value.

    Each block of four weeks is forecast from older ones only, as ``weekly_units_forecast``
    would have done then. Per platform and region: the ``weeks`` scored, their
    ``mean_units``, and the mean absolute ``forecast_error`` and ``baseline_error``.
    """
    keys = ["platform", "region", "_block"]
    known = _blocks(weekly)
    series = Window.partitionBy("platform", "region").orderBy(F.desc("_block"))
    latest = known.groupBy(*keys).agg(F.max_by("units", "week_start").alias("_latest"))
    before = latest.select(*keys, F.lag("_latest").over(series).alias("_before")).where("_before is not null")
    return (
        known.join(before, keys)
        .groupBy("platform", "region")
        .agg(
            F.count("units").alias("weeks"),
            F.avg("units").alias("mean_units"),
            F.avg(F.abs(_decayed("_before", "_step") - F.col("units"))).alias("forecast_error"),
            F.avg(F.abs(F.col("_before") - F.col("units"))).alias("baseline_error"),
        )
    )


def lifetime_units_forecast(current: DataFrame, folds: int = 5) -> DataFrame:
    """Forecast the total units of every release from its first four weeks in the feed.

    Early units are scaled by how much other releases went on to sell: the median of total by
    early units, weighted by early units, which has the smallest absolute error. Releases
    are dealt into ``folds`` by name and platform, and each fold's factor is learned from the
    others, so a release's later weeks never touch its own forecast. Ratios are counted in
    steps of 0.01 up to 100. A release without early units is forecast at 0.
    """
    release = Window.partitionBy("name", "platform")
    # One row per release and week first, so the window holds weeks and not reports.
    weeks = current.groupBy("name", "platform", "week_start").agg(F.sum("units").alias("units")).withColumn("first_week", F.min("week_start").over(release))
    early = F.when(F.datediff("week_start", "first_week") < 28, F.col("units"))
    totals = (
        weeks.groupBy("name", "platform")
        .agg(F.first("first_week").alias("first_week"), F.sum(early).alias("early_units"), F.sum("units").alias("total_units"))
        .withColumn("fold", F.pmod(F.xxhash64("name", "platform"), F.lit(folds)).cast("int"))
    )
    ratio = F.round(F.least(F.greatest(F.col("total_units") / F.col("early_units"), F.lit(0.0)), F.lit(100.0)), 2)
    counted = totals.where("early_units > 0 and total_units is not null").groupBy("fold", ratio.alias("ratio")).agg(F.sum("early_units").alias("weight"))
    others = (
        counted.select(F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("for_fold"), "*")
        .where("for_fold <> fold")
        .groupBy(F.col("for_fold").alias("fold"), "ratio")
        .agg(F.sum("weight").alias("weight"))
    )
    fold = Window.partitionBy("fold")
    below = F.sum("weight").over(fold.orderBy("ratio"))
    factors = others.select("fold", "ratio", (below >= F.sum("weight").over(fold) / 2).alias("half")).where("half").groupBy("fold").agg(F.min("ratio").alias("factor"))
    forecast = F.coalesce(F.greatest("early_units", F.lit(0.0)), F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))
    # One row per fold, so it is small whatever the feed holds.
    return totals.join(F.broadcast(factors), "fold", "left").select("name", "platform", "first_week", "early_units", "total_units", forecast.alias("forecast_units"))


def report_gaps(current: DataFrame) -> DataFrame:
    """Runs of weeks without a report between two reported weeks of a release in a region.

    One row per gap: ``gap_start`` (the first missing week), ``resumed`` (the next
    reported week) and ``missing_weeks``. Neighbouring weeks less than 14 days apart
    enclose no gap.
    """
    weeks = Window.partitionBy("name", "platform", "region").orderBy("week_start")
    days = F.datediff("resumed", "week_start")
    return (
        current.select("name", "platform", "region", "week_start", F.lead("week_start").over(weeks).alias("resumed"))
        .where(days >= 14)
        .select("name", "platform", "region", F.date_add("week_start", 7).alias("gap_start"), "resumed", (F.floor(days / 7) - 1).cast("int").alias("missing_weeks"))
    )


# ---------------------------------------------------------------- SQL statements of the results

_REGION_KEY_SQL = (
    "CASE upper(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) WHEN 'NA' THEN 'NA' WHEN 'EU' THEN 'EU' "
    "WHEN 'JP' THEN 'JP' WHEN 'OTHER' THEN 'Other' END"
)
_FOLD_SQL = "lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g'))"
CURRENT_REPORTS_CTE = f"""dedup AS (SELECT DISTINCT * FROM sales_reports),
keyed AS (SELECT report_id, name, platform, {_REGION_KEY_SQL} AS region, week_start, units, source, reported_at FROM dedup),
current AS (SELECT name, platform, region, week_start, units, source, report_id, reported_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY name, platform, region, week_start ORDER BY reported_at DESC, report_id DESC) AS n
  FROM keyed WHERE region IS NOT NULL) WHERE n = 1)"""
_CUR = "WITH " + CURRENT_REPORTS_CTE + "\n"

DEDUPE_REPORTS_SQL = "SELECT DISTINCT report_id, name, platform, region, week_start, units, source, reported_at FROM sales_reports"
CURRENT_REPORTS_SQL = _CUR + "SELECT * FROM current"
WEEKLY_PLATFORM_REGION_TOTALS_SQL = (
    _CUR + "SELECT platform, region, week_start, SUM(units) AS units, count(*) AS reports FROM current "
    "GROUP BY platform, region, week_start"
)
REPORT_GAPS_SQL = (
    _CUR + ", n AS (SELECT *, lead(week_start) OVER (PARTITION BY name, platform, region ORDER BY week_start) AS resumed FROM current)\n"
    "SELECT name, platform, region, CAST(week_start + INTERVAL 7 DAY AS DATE) AS gap_start, resumed, "
    "CAST((resumed - week_start) // 7 - 1 AS INTEGER) AS missing_weeks FROM n WHERE resumed - week_start >= 14"
)
# Written out: the current reports among those that had arrived by each New Year.
REPORTS_AS_OF_SQL = f"""WITH new_years AS (SELECT CAST(unnest(generate_series(date_trunc('year', min(reported_at)),
  max(reported_at) + INTERVAL 1 YEAR, INTERVAL 1 YEAR)) AS DATE) AS as_of FROM sales_reports),
needed AS (SELECT as_of FROM new_years WHERE as_of < (SELECT max(reported_at) + INTERVAL 1 YEAR FROM sales_reports)),
keyed AS (SELECT DISTINCT report_id, name, platform, {_REGION_KEY_SQL} AS region, week_start, units, reported_at FROM sales_reports),
known AS (SELECT *, row_number() OVER (PARTITION BY as_of, name, platform, region, week_start
  ORDER BY reported_at DESC, report_id DESC) AS n FROM needed JOIN keyed ON reported_at <= as_of AND region IS NOT NULL)
SELECT as_of, platform, CAST(date_trunc('year', week_start) AS DATE) AS year, count(*) AS reports, SUM(units) AS units
FROM known WHERE n = 1 GROUP BY ALL"""
STALLED_RELEASES_SQL = f"""SELECT name, platform, max(reported_at) AS last_reported_at, max(week_start) AS last_week FROM sales_reports
GROUP BY name, platform HAVING max(reported_at) < (SELECT max(reported_at) FROM sales_reports) - INTERVAL {STALLED_AFTER_DAYS} DAY"""
LATE_REPORTS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM sales_reports), s AS (SELECT *, epoch(reported_at) - "
    "(epoch(CAST(week_start AS TIMESTAMP)) + 7 * 86400) AS late FROM d)\n"
    "SELECT report_id, name, platform, region, week_start, reported_at, CAST(floor(late / 86400) AS INTEGER) AS days_late "
    "FROM s WHERE late > 28 * 86400"
)
SUPERSEDED_REPORTS_SQL = (
    _CUR
    + "SELECT k.report_id, k.name, k.platform, k.region, k.week_start, k.units, c.report_id AS superseded_by, "
    "c.units AS current_units FROM keyed k JOIN current c ON k.name = c.name AND k.platform = c.platform "
    "AND k.region = c.region AND k.week_start = c.week_start WHERE k.report_id <> c.report_id"
)
RELEASE_TOTALS_FROM_REPORTS_SQL = (
    _CUR
    + "SELECT name, platform, CAST(date_trunc('year', week_start) AS DATE) AS year, "
    + ", ".join(
        f"SUM(CASE WHEN region = '{r}' THEN units END) AS {n}"
        for r, n in zip(REGIONS, ("na_units", "eu_units", "jp_units", "other_units"), strict=True)
    )
    + ", SUM(units) AS global_units FROM current GROUP BY name, platform, date_trunc('year', week_start)"
)


def _sheet_key_sql(typed_cte: str) -> str:
    return (
        "WITH "
        + typed_cte
        + ", "
        + CURRENT_REPORTS_CTE
        + f""",
sheet AS (SELECT {_FOLD_SQL} AS name_key, platform,
  CAST(SUM(CAST(na_sales + eu_sales + jp_sales + other_sales AS DECIMAL(38,2))) AS DOUBLE) AS sheet_sales
  FROM typed WHERE name IS NOT NULL AND platform IS NOT NULL GROUP BY 1, 2),
feed AS (SELECT {_FOLD_SQL} AS name_key, platform, SUM(units) AS feed_units FROM current GROUP BY 1, 2)
"""
    )


def reports_vs_sheet_sql(typed_cte: str) -> str:
    return (
        _sheet_key_sql(typed_cte)
        + "SELECT s.name_key, s.platform, sheet_sales, feed_units, feed_units - sheet_sales AS difference "
        "FROM sheet s JOIN feed f ON s.name_key = f.name_key AND s.platform = f.platform"
    )


def unmatched_reports_sql(typed_cte: str) -> str:
    return (
        _sheet_key_sql(typed_cte)
        + f"SELECT name, platform, count(*) AS reports FROM current c WHERE NOT EXISTS (SELECT 1 FROM sheet s "
        f"WHERE s.name_key = {_FOLD_SQL.replace('name', 'c.name')} AND s.platform = c.platform) GROUP BY name, platform"
    )


FIRST_WEEK_SALES_SQL = (
    _CUR
    + """, w AS (SELECT name, platform, week_start, SUM(units) AS units FROM current GROUP BY 1, 2, 3),
f AS (SELECT *, min(week_start) OVER (PARTITION BY name, platform) AS first_week,
  count(*) OVER (PARTITION BY name, platform) AS weeks FROM w)
SELECT name, platform, first_week, units AS first_week_units, weeks FROM f WHERE week_start = first_week"""
)
RELEASE_SALES_CURVE_SQL = (
    _CUR
    + """, w AS (SELECT name, platform, week_start, SUM(units) AS units FROM current GROUP BY 1, 2, 3)
SELECT name, platform, week_start,
       CAST(floor(date_diff('day', min(week_start) OVER (PARTITION BY name, platform), week_start) / 7) AS INTEGER) AS week_number,
       units,
       SUM(units) OVER (PARTITION BY name, platform ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_units
FROM w"""
)
REPORTING_COMPLETENESS_SQL = f"""WITH keyed AS (
  SELECT name, platform, {_REGION_KEY_SQL} AS region, week_start, units, report_id, reported_at,
         epoch_us(reported_at) - epoch_us(CAST(week_start AS TIMESTAMP)) - 7 * 86400000000 AS delay
  FROM (SELECT DISTINCT * FROM sales_reports)),
weeks AS (SELECT unnest(range(0, 1000)) AS n),
needed AS (SELECT n FROM weeks WHERE n = 0 OR (n - 1) * 7 * 86400000000 < (SELECT max(delay) FROM keyed WHERE region IS NOT NULL)),
latest AS (SELECT n, arg_max(struct_pack(u := units), (reported_at, report_id)).u AS units
  FROM needed JOIN keyed ON delay <= n * 7 * 86400000000 WHERE region IS NOT NULL GROUP BY n, name, platform, region, week_start),
known AS (SELECT n, count(l.n) AS reports, sum(units) AS units FROM needed LEFT JOIN latest l USING (n) GROUP BY n)
SELECT CAST(n AS INTEGER) AS weeks_after, reports, units AS known_units,
       units / nullif((SELECT arg_max(struct_pack(u := units), n).u FROM known), 0) AS share FROM known"""


def release_sales_curve_by_genre_sql(typed_cte: str) -> str:
    return f"""WITH {typed_cte},
counted AS (SELECT {_FOLD_SQL} AS name_key, platform, genre, count(*) AS n FROM typed WHERE name IS NOT NULL AND genre IS NOT NULL GROUP BY ALL),
genres AS (SELECT name_key, platform, genre FROM counted QUALIFY row_number() OVER (PARTITION BY name_key, platform ORDER BY n DESC, genre) = 1),
curve AS ({RELEASE_SALES_CURVE_SQL})
SELECT g.genre, week_number, count(units) AS releases, avg(units) AS average_units
FROM curve c JOIN genres g ON g.name_key = {_FOLD_SQL.replace('name', 'c.name')} AND g.platform = c.platform GROUP BY ALL"""


ON_TIME_WEEKLY_TOTALS_SQL = f"""WITH dedup AS (SELECT DISTINCT * FROM sales_reports),
keyed AS (SELECT report_id, name, platform, {_REGION_KEY_SQL} AS region, week_start, units, reported_at FROM dedup
  WHERE epoch(reported_at) - (epoch(CAST(week_start AS TIMESTAMP)) + 7 * 86400) <= 28 * 86400),
current AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY name, platform, region, week_start
  ORDER BY reported_at DESC, report_id DESC) AS n FROM keyed WHERE region IS NOT NULL) WHERE n = 1)
SELECT platform, region, week_start, SUM(units) AS units, count(*) AS reports FROM current GROUP BY platform, region, week_start"""
