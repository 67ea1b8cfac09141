"""Market analytics over typed sales rows.

Every report here is a grouped aggregate, in places followed by a join of two
aggregates or a window over one group's aggregated rows (a year's publishers, a
genre's titles), never over raw fact rows. Group totals follow the sheet's rule
(per-region sums added, NULL only when a region is NULL on every row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import REGION_COLUMNS, TOTAL_TYPE, group_total, ratio, sum_as
from salescope.functions.text import fold, strip_space
from salescope.operators.ranking import top_k_per_group
from salescope.operators.shares import shares_within
from salescope.operators.totals import DIMENSIONS, by_dimension, dimension_totals
from salescope.plans.sheet import ENRICHED_SALES_CTE, TYPED_SALES_CTE, with_global_sales
from salescope.sources.storage import stored

REGION_LABELS = {"na_sales": "NA", "eu_sales": "EU", "jp_sales": "JP", "other_sales": "Other"}
_BEST_TITLE = [("total_sales", True), ("name", False)]


def series_of(name: str) -> F.Column:
    """The series a title belongs to, folded: without its subtitle and its final number.

    The subtitle starts at the first colon. A final word of digits, or of the letters
    i, v and x, is a sequel's number unless it is the only word.
    """
    main = strip_space(F.regexp_extract(fold(name), r"^[^:]*", 0))
    series = F.regexp_replace(main, r"(\S)\s+(?:[0-9]+|[ivx]+)$", "$1")
    return F.when(series != "", series).otherwise(fold(name))


def series_totals(typed: DataFrame) -> DataFrame:
    """Per series of two titles or more: titles, releases, first and last year, total sales."""
    return (
        typed.where("name is not null")
        .groupBy(series_of("name").alias("series"))
        .agg(
            F.count_distinct(fold("name")).alias("titles"),
            F.count(F.lit(1)).alias("releases"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            group_total().alias("total_sales"),
        )
        .where("titles >= 2")
    )


def regional_totals(typed: DataFrame) -> DataFrame:
    """Per dimension and value (NULL included): each region's sum, the worldwide sum and rows."""
    measures = (*REGION_COLUMNS, "global_sales")
    cells = by_dimension(with_global_sales(typed), DIMENSIONS, keep=measures)
    names = ("total_na", "total_eu", "total_jp", "total_other", "total_global")
    return cells.groupBy("dimension", "value").agg(
        *[sum_as(m).alias(n) for m, n in zip(measures, names, strict=True)], F.count(F.lit(1)).alias("rows")
    )


def all_dimension_totals(typed: DataFrame) -> DataFrame:
    """``(dimension, value, total)`` for every non-NULL title, publisher, platform and genre."""
    return dimension_totals(typed)


def _title_sums(typed: DataFrame, group: str) -> DataFrame:
    rows = with_global_sales(typed).where(F.col(group).isNotNull() & F.col("name").isNotNull())
    return rows.groupBy(group, "name").agg(sum_as("global_sales").alias("total_sales"))


def top_titles_per(typed: DataFrame, group: str, k: int = 10) -> DataFrame:
    """For every value of ``group``, its ``k`` best titles by summed worldwide sales."""
    best = top_k_per_group(_title_sums(typed, group), [group], _BEST_TITLE, k, "position")
    return best.select(group, "position", "name", "total_sales")


def top_titles_per_genre(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_titles_per(typed, "genre", k)


def top_titles_per_platform(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_titles_per(typed, "platform", k)


def top_titles_per_year(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_titles_per(typed, "year", k)


def region_leaders_by_year(typed: DataFrame) -> DataFrame:
    """For each year and region, the title that sold most there (ties to the smallest name).

    The pick is ``min(struct(-total, name))``: an aggregate, not a sort of the group.
    """
    rows = typed.where(F.col("year").isNotNull() & F.col("name").isNotNull())
    sums = rows.groupBy("year", "name").agg(*[F.sum(c).alias(c) for c in REGION_COLUMNS])
    per_region = F.array(
        *[F.struct(F.lit(label).alias("region"), F.col(c).alias("region_total")) for c, label in REGION_LABELS.items()]
    )
    cells = sums.select("year", "name", F.explode(per_region).alias("_r")).select("year", "name", "_r.*")
    best = (
        cells.where(F.col("region_total").isNotNull())
        .groupBy("year", "region")
        .agg(F.min(F.struct((-F.col("region_total")).alias("neg"), F.col("name"))).alias("_b"))
    )
    return best.select(
        "year", "region", F.col("_b.name").alias("name"), (-F.col("_b.neg")).cast(TOTAL_TYPE).alias("region_total")
    )


def publisher_genre_totals(typed: DataFrame) -> DataFrame:
    """Group total and rows per (publisher, genre); NULLs form their own groups."""
    return typed.groupBy("publisher", "genre").agg(
        group_total().alias("total_sales"), F.count(F.lit(1)).alias("releases")
    )


def platform_year_totals(typed: DataFrame) -> DataFrame:
    """Group total and rows per (platform, year); NULLs form their own groups."""
    return typed.groupBy("platform", "year").agg(
        group_total().alias("total_sales"), F.count(F.lit(1)).alias("releases")
    )


def platform_lifecycle(typed: DataFrame) -> DataFrame:
    """Per platform: first and last release year, best year, total and rows."""
    rows = typed.where(F.col("platform").isNotNull())
    overall = rows.groupBy("platform").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        group_total().alias("total_sales"),
        F.count(F.lit(1)).alias("releases"),
    )
    yearly = rows.where(F.col("year").isNotNull()).groupBy("platform", "year").agg(group_total().alias("t"))
    peak = (
        yearly.where(F.col("t").isNotNull())
        .groupBy("platform")
        .agg(F.min(F.struct((-F.col("t")).alias("neg"), F.col("year"))).alias("_p"))
        .select("platform", F.col("_p.year").alias("peak_year"))
    )
    return overall.join(peak, "platform", "left").select(
        "platform", "first_year", "last_year", "peak_year", "total_sales", "releases"
    )


def region_mix(typed: DataFrame, key: str) -> DataFrame:
    """Per ``key`` value: each region's fraction of the four regions' sum (NULL when it is 0)."""
    sums = typed.where(F.col(key).isNotNull()).groupBy(key).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in REGION_COLUMNS]
    )
    s = sum((F.col(c) for c in REGION_COLUMNS[1:]), F.col(REGION_COLUMNS[0]))
    names = ("share_na", "share_eu", "share_jp", "share_other")
    return sums.select(key, *[ratio(F.col(c), s).alias(n) for c, n in zip(REGION_COLUMNS, names, strict=True)])


def region_mix_by_platform(typed: DataFrame) -> DataFrame:
    return region_mix(typed, "platform")


def genre_region_mix(typed: DataFrame) -> DataFrame:
    return region_mix(typed, "genre")


def publisher_year_totals(typed: DataFrame) -> DataFrame:
    """Group total per (publisher, year) for rows with both present."""
    rows = typed.where(F.col("publisher").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("publisher", "year").agg(group_total().alias("total_sales"))


def publisher_yoy_growth(typed: DataFrame) -> DataFrame:
    """Each publisher-year total beside the same publisher's total of the year before."""
    totals = publisher_year_totals(typed)
    previous = totals.select(
        "publisher", F.add_months("year", 12).alias("year"), F.col("total_sales").alias("previous_total")
    )
    joined = totals.join(previous, ["publisher", "year"], "left")
    growth = ratio(F.col("total_sales"), F.col("previous_total")) - F.lit(1.0)
    return joined.select("publisher", "year", "total_sales", "previous_total", growth.alias("growth"))


def cumulative_publisher_sales(typed: DataFrame) -> DataFrame:
    """Each publisher-year total and the publisher's running total up to that year."""
    w = Window.partitionBy("publisher").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return publisher_year_totals(typed).withColumn("running_total", F.sum("total_sales").over(w).cast(TOTAL_TYPE))


def title_release_span(typed: DataFrame) -> DataFrame:
    """Per title: first and last year, platforms, rows and all-time total."""
    return (
        typed.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("platform").alias("platforms"),
            F.count(F.lit(1)).alias("releases"),
            group_total().alias("total_sales"),
        )
    )


def multi_platform_titles(typed: DataFrame, n: int = 3) -> DataFrame:
    """Titles on at least ``n`` distinct platforms, with the sorted platform list."""
    rows = typed.where(F.col("name").isNotNull() & F.col("platform").isNotNull())
    listed = rows.groupBy("name").agg(F.array_sort(F.collect_set("platform")).alias("platform_list"))
    return listed.select("name", F.size("platform_list").cast("long").alias("platforms"), "platform_list").where(
        F.col("platforms") >= n
    )


def platform_exclusives(typed: DataFrame) -> DataFrame:
    """Per platform: titles released on no other platform, counted, and their totals summed.

    A title's total covers all its rows, also those without a platform, which don't make it
    less exclusive. One aggregate per title, then one per platform.
    """
    single = (
        typed.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count_distinct("platform").alias("_n"),
            F.min("platform").alias("platform"),
            group_total().alias("title_total"),
        )
        .where(F.col("_n") == 1)
    )
    return single.groupBy("platform").agg(
        F.count(F.lit(1)).alias("exclusives"), sum_as("title_total").alias("exclusive_sales")
    )


def genre_publisher_concentration(typed: DataFrame) -> DataFrame:
    """Per genre: publishers, the leading publisher and its share, and the HHI of shares."""
    rows = with_global_sales(typed).where(
        F.col("genre").isNotNull() & F.col("publisher").isNotNull() & F.col("global_sales").isNotNull()
    )
    per_pub = rows.groupBy("genre", "publisher").agg(F.sum("global_sales").alias("s"))
    per_genre = per_pub.groupBy("genre").agg(
        F.count(F.lit(1)).alias("publishers"),
        F.sum("s").alias("S"),
        F.min(F.struct((-F.col("s")).alias("neg"), F.col("publisher"))).alias("_top"),
        F.sum(F.pow(F.col("s").cast("double"), 2)).alias("sq"),
    )
    total = F.col("S")
    return per_genre.select(
        "genre",
        "publishers",
        F.col("_top.publisher").alias("top_publisher"),
        ratio(-F.col("_top.neg"), total).alias("top_share"),
        F.when(total != 0, F.col("sq") / F.pow(total.cast("double"), 2)).alias("hhi"),
    )


def publisher_rank_by_year(typed: DataFrame) -> DataFrame:
    """All publishers numbered within each year by that year's total (no ties, no gaps)."""
    totals = typed.where(F.col("year").isNotNull() & F.col("publisher").isNotNull()).groupBy("year", "publisher").agg(
        group_total().alias("total_sales")
    )
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("total_sales"), F.asc("publisher"))
    return totals.withColumn("position", F.row_number().over(w).cast("int"))


def maker_totals(typed: DataFrame, platforms: DataFrame) -> DataFrame:
    """Total, platforms and rows per platform maker (rows of unknown platforms left out)."""
    joined = typed.join(platforms.select("platform", "maker"), "platform")
    return joined.groupBy("maker").agg(
        group_total().alias("total_sales"),
        F.count_distinct("platform").alias("platforms"),
        F.count(F.lit(1)).alias("releases"),
    )


def kind_totals_by_year(typed: DataFrame, platforms: DataFrame) -> DataFrame:
    """Total and rows per platform kind and release year."""
    rows = typed.where(F.col("year").isNotNull())
    joined = rows.join(platforms.select("platform", "kind"), "platform")
    return joined.groupBy("kind", "year").agg(group_total().alias("total_sales"), F.count(F.lit(1)).alias("releases"))


def yearly_region_totals(typed: DataFrame) -> DataFrame:
    """Per release year (NULL included): each region's sum and the rows."""
    names = ("na_total", "eu_total", "jp_total", "other_total")
    return typed.groupBy("year").agg(
        *[sum_as(c).alias(n) for c, n in zip(REGION_COLUMNS, names, strict=True)], F.count(F.lit(1)).alias("releases")
    )


def publisher_share_by_year(typed: DataFrame) -> DataFrame:
    """Each publisher's share of a year's recomputed worldwide sales."""
    rows = with_global_sales(typed).where(
        F.col("year").isNotNull() & F.col("publisher").isNotNull() & F.col("global_sales").isNotNull()
    )
    sums = rows.groupBy("year", "publisher").agg(sum_as("global_sales").alias("publisher_sales"))
    return shares_within(sums, ["year"], "publisher_sales", "share")


def approx_titles_per_year(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per year (relative std. error ``rsd``)."""
    return typed.groupBy("year").agg(F.approx_count_distinct("name", rsd).cast("double").alias("titles_estimate"))


def approx_distinct_titles_per_publisher(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per publisher."""
    return (
        typed.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(F.approx_count_distinct("name", rsd).cast("double").alias("titles_estimate"))
    )


def approx_sales_quantiles_by_genre(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre: rows, and approximate median and 90th percentile of worldwide sales.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is at
    most ``1/accuracy`` of the group's rows.
    """
    rows = with_global_sales(typed).where(F.col("genre").isNotNull() & F.col("global_sales").isNotNull())
    q = F.percentile_approx("global_sales", [0.5, 0.9], accuracy)
    return rows.groupBy("genre").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "genre", "rows", F.col("_q")[0].cast(TOTAL_TYPE).alias("median"), F.col("_q")[1].cast(TOTAL_TYPE).alias("p90")
    )


def sales_outliers(typed: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose ``ln(1 + sales)`` lies more than ``threshold`` deviations from their
    platform-and-genre mean (groups of under three rows or zero deviation skipped)."""
    rows = with_global_sales(typed).where(
        F.col("platform").isNotNull() & F.col("genre").isNotNull() & F.col("global_sales").isNotNull()
    )
    rows = rows.withColumn("_x", F.log1p(F.col("global_sales").cast("double")))
    stats = rows.groupBy("platform", "genre").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("_mean"), F.stddev_samp("_x").alias("_sd")
    )
    stats = stats.where((F.col("_n") >= 3) & (F.col("_sd") > 0))
    z = (F.col("_x") - F.col("_mean")) / F.col("_sd")
    return (
        rows.join(stored(stats, "sales-spread"), ["platform", "genre"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("name", "platform", "genre", "year", "global_sales", "z")
    )


# ---------------------------------------------------------------- SQL statements of the results

_TYPED = "WITH " + TYPED_SALES_CTE + "\n"
_ENRICHED = "WITH " + ENRICHED_SALES_CTE + "\n"
_GT = "CAST(SUM(na_sales) + SUM(eu_sales) + SUM(jp_sales) + SUM(other_sales) AS DECIMAL(38,2))"


def _dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,2))"


REGIONAL_TOTALS_SQL = (
    _ENRICHED
    + ", cells AS ("
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, na_sales, eu_sales, jp_sales, other_sales, global_sales FROM enriched"
        for d in DIMENSIONS
    )
    + ")\nSELECT dimension, value, "
    + ", ".join(
        f"{_dec(f'SUM({m})')} AS {n}"
        for m, n in zip(
            (*REGION_COLUMNS, "global_sales"), ("total_na", "total_eu", "total_jp", "total_other", "total_global"), strict=True
        )
    )
    + ", count(*) AS rows FROM cells GROUP BY dimension, value"
)
DIMENSION_TOTALS_SQL = (
    _TYPED
    + ", cells AS ("
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, na_sales, eu_sales, jp_sales, other_sales FROM typed WHERE {d} IS NOT NULL"
        for d in DIMENSIONS
    )
    + f")\nSELECT dimension, value, {_GT} AS total FROM cells GROUP BY dimension, value"
)


def _top_titles_per_sql(group: str) -> str:
    return (
        _ENRICHED
        + f""", sums AS (SELECT {group}, name, {_dec('SUM(global_sales)')} AS total_sales FROM enriched
  WHERE {group} IS NOT NULL AND name IS NOT NULL GROUP BY {group}, name),
numbered AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY {group} ORDER BY total_sales DESC NULLS LAST, name ASC) AS INTEGER) AS position FROM sums)
SELECT {group}, position, name, total_sales FROM numbered WHERE position <= 10"""
    )


TOP_TITLES_PER_GENRE_SQL = _top_titles_per_sql("genre")
TOP_TITLES_PER_PLATFORM_SQL = _top_titles_per_sql("platform")
TOP_TITLES_PER_YEAR_SQL = _top_titles_per_sql("year")
REGION_LEADERS_BY_YEAR_SQL = (
    _TYPED
    + ", sums AS (SELECT year, name, "
    + ", ".join(f"SUM({c}) AS {c}" for c in REGION_COLUMNS)
    + " FROM typed WHERE year IS NOT NULL AND name IS NOT NULL GROUP BY year, name), cells AS ("
    + " UNION ALL ".join(f"SELECT year, '{lab}' AS region, name, {c} AS region_total FROM sums" for c, lab in REGION_LABELS.items())
    + """), numbered AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, region ORDER BY region_total DESC, name ASC) AS n
  FROM cells WHERE region_total IS NOT NULL)
SELECT year, region, name, CAST(region_total AS DECIMAL(38,2)) AS region_total FROM numbered WHERE n = 1"""
)
SERIES_TOTALS_SQL = (
    _TYPED
    + rf""", folded AS (SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS title FROM typed WHERE name IS NOT NULL),
mains AS (SELECT *, regexp_replace(split_part(title, ':', 1), '^\s+|\s+$', '', 'g') AS main FROM folded),
named AS (SELECT *, coalesce(nullif(regexp_replace(main, '(\S)\s+([0-9]+|[ivx]+)$', '\1'), ''), title) AS series FROM mains)
SELECT series, count(DISTINCT title) AS titles, count(*) AS releases, min(year) AS first_year, max(year) AS last_year,
       {_GT} AS total_sales FROM named GROUP BY series HAVING count(DISTINCT title) >= 2"""
)
PUBLISHER_GENRE_TOTALS_SQL = (
    _TYPED + f"SELECT publisher, genre, {_GT} AS total_sales, count(*) AS releases FROM typed GROUP BY publisher, genre"
)
PLATFORM_YEAR_TOTALS_SQL = (
    _TYPED + f"SELECT platform, year, {_GT} AS total_sales, count(*) AS releases FROM typed GROUP BY platform, year"
)
PLATFORM_LIFECYCLE_SQL = (
    _TYPED
    + f""", overall AS (SELECT platform, min(year) AS first_year, max(year) AS last_year, {_GT} AS total_sales,
     count(*) AS releases FROM typed WHERE platform IS NOT NULL GROUP BY platform),
yearly AS (SELECT platform, year, {_GT} AS t FROM typed WHERE platform IS NOT NULL AND year IS NOT NULL GROUP BY platform, year),
peak AS (SELECT platform, year AS peak_year FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY platform ORDER BY t DESC, year ASC) AS n
  FROM yearly WHERE t IS NOT NULL) WHERE n = 1)
SELECT o.platform, first_year, last_year, peak_year, total_sales, releases FROM overall o LEFT JOIN peak p ON o.platform = p.platform"""
)


def _region_mix_sql(key: str) -> str:
    sums = ", ".join(f"COALESCE(SUM({c}), 0) AS {c}" for c in REGION_COLUMNS)
    shares = ", ".join(
        f"CAST({c} AS DOUBLE) / NULLIF(CAST(na_sales + eu_sales + jp_sales + other_sales AS DOUBLE), 0) AS {n}"
        for c, n in zip(REGION_COLUMNS, ("share_na", "share_eu", "share_jp", "share_other"), strict=True)
    )
    return _TYPED + f"SELECT {key}, {shares} FROM (SELECT {key}, {sums} FROM typed WHERE {key} IS NOT NULL GROUP BY {key})"


REGION_MIX_BY_PLATFORM_SQL = _region_mix_sql("platform")
GENRE_REGION_MIX_SQL = _region_mix_sql("genre")
_PUB_YEAR = (
    f", py AS (SELECT publisher, year, {_GT} AS total_sales FROM typed "
    "WHERE publisher IS NOT NULL AND year IS NOT NULL GROUP BY publisher, year)\n"
)
PUBLISHER_YOY_GROWTH_SQL = (
    _TYPED
    + _PUB_YEAR
    + """SELECT a.publisher, a.year, a.total_sales, b.total_sales AS previous_total,
       CAST(a.total_sales AS DOUBLE) / NULLIF(CAST(b.total_sales AS DOUBLE), 0) - 1 AS growth
FROM py a LEFT JOIN py b ON a.publisher = b.publisher AND b.year = a.year - INTERVAL 1 YEAR"""
)
CUMULATIVE_PUBLISHER_SALES_SQL = (
    _TYPED
    + _PUB_YEAR
    + "SELECT publisher, year, total_sales, CAST(SUM(total_sales) OVER (PARTITION BY publisher ORDER BY year "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total FROM py"
)
TITLE_RELEASE_SPAN_SQL = (
    _TYPED
    + f"SELECT name, min(year) AS first_year, max(year) AS last_year, count(DISTINCT platform) AS platforms, "
    f"count(*) AS releases, {_GT} AS total_sales FROM typed WHERE name IS NOT NULL GROUP BY name"
)
MULTI_PLATFORM_TITLES_SQL = (
    _TYPED
    + "SELECT name, count(DISTINCT platform) AS platforms, list_sort(list(DISTINCT platform)) AS platform_list "
    "FROM typed WHERE name IS NOT NULL AND platform IS NOT NULL GROUP BY name HAVING count(DISTINCT platform) >= 3"
)
PLATFORM_EXCLUSIVES_SQL = (
    _TYPED
    + f""", single AS (SELECT name, min(platform) AS platform, {_GT} AS t FROM typed
  WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT platform) = 1)
SELECT platform, count(*) AS exclusives, CAST(SUM(t) AS DECIMAL(38,2)) AS exclusive_sales FROM single GROUP BY platform"""
)
GENRE_PUBLISHER_CONCENTRATION_SQL = (
    _ENRICHED
    + """, pp AS (SELECT genre, publisher, SUM(global_sales) AS s FROM enriched
  WHERE genre IS NOT NULL AND publisher IS NOT NULL AND global_sales IS NOT NULL GROUP BY genre, publisher),
g AS (SELECT genre, count(*) AS publishers, SUM(s) AS total, SUM(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) AS sq FROM pp GROUP BY genre),
top AS (SELECT genre, publisher, s FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY genre ORDER BY s DESC, publisher ASC) AS n FROM pp) WHERE n = 1)
SELECT g.genre, g.publishers, top.publisher AS top_publisher,
       CAST(top.s AS DOUBLE) / NULLIF(CAST(g.total AS DOUBLE), 0) AS top_share,
       CASE WHEN g.total <> 0 THEN g.sq / (CAST(g.total AS DOUBLE) * CAST(g.total AS DOUBLE)) END AS hhi
FROM g JOIN top ON g.genre = top.genre"""
)
PUBLISHER_RANK_BY_YEAR_SQL = (
    _TYPED
    + f""", t AS (SELECT year, publisher, {_GT} AS total_sales FROM typed WHERE year IS NOT NULL AND publisher IS NOT NULL
  GROUP BY year, publisher)
SELECT year, publisher, total_sales,
       CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_sales DESC NULLS LAST, publisher ASC) AS INTEGER) AS position
FROM t"""
)
MAKER_TOTALS_SQL = (
    _TYPED
    + f"SELECT p.maker, {_GT} AS total_sales, count(DISTINCT t.platform) AS platforms, count(*) AS releases "
    "FROM typed t JOIN platform_info p ON t.platform = p.platform GROUP BY p.maker"
)
KIND_TOTALS_BY_YEAR_SQL = (
    _TYPED
    + f"SELECT p.kind, t.year, {_GT} AS total_sales, count(*) AS releases FROM typed t "
    "JOIN platform_info p ON t.platform = p.platform WHERE t.year IS NOT NULL GROUP BY p.kind, t.year"
)
YEARLY_REGION_TOTALS_SQL = (
    _TYPED
    + "SELECT year, "
    + ", ".join(
        f"{_dec(f'SUM({c})')} AS {n}"
        for c, n in zip(REGION_COLUMNS, ("na_total", "eu_total", "jp_total", "other_total"), strict=True)
    )
    + ", count(*) AS releases FROM typed GROUP BY year"
)
PUBLISHER_SHARE_BY_YEAR_SQL = (
    _ENRICHED
    + """, ps AS (SELECT year, publisher, CAST(SUM(global_sales) AS DECIMAL(38,2)) AS publisher_sales FROM enriched
  WHERE year IS NOT NULL AND publisher IS NOT NULL AND global_sales IS NOT NULL GROUP BY year, publisher)
SELECT year, publisher, publisher_sales,
       CAST(publisher_sales AS DOUBLE) / NULLIF(CAST(SUM(publisher_sales) OVER (PARTITION BY year) AS DOUBLE), 0) AS share
FROM ps"""
)
SALES_OUTLIERS_SQL = (
    _ENRICHED
    + """, r AS (SELECT name, platform, genre, year, global_sales, ln(1 + CAST(global_sales AS DOUBLE)) AS x FROM enriched
  WHERE platform IS NOT NULL AND genre IS NOT NULL AND global_sales IS NOT NULL),
s AS (SELECT platform, genre, count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM r GROUP BY platform, genre)
SELECT name, r.platform, r.genre, year, global_sales, (x - m) / sd AS z FROM r JOIN s ON r.platform = s.platform AND r.genre = s.genre
WHERE n >= 3 AND sd > 0 AND abs((x - m) / sd) > 3"""
)
PUBLISHER_TOTALS_SQL = (
    _TYPED + f"SELECT publisher, {_GT} AS total_sales FROM typed WHERE publisher IS NOT NULL GROUP BY publisher"
)


def new_titles_per_year(typed: DataFrame) -> DataFrame:
    """Titles counted once, in the year of their first release (non-NULL years only)."""
    first = (
        typed.where(F.col("name").isNotNull() & F.col("year").isNotNull())
        .groupBy("name")
        .agg(F.min("year").alias("year"))
    )
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("new_titles"))


NEW_TITLES_PER_YEAR_SQL = (
    _TYPED
    + "SELECT year, count(*) AS new_titles FROM (SELECT name, min(year) AS year FROM typed "
    "WHERE name IS NOT NULL AND year IS NOT NULL GROUP BY name) GROUP BY year"
)
