"""The standard sales reports: leaderboards, top-k lists, trends and pie-chart shares.

Builders take typed rows (see ``sheet.typed_sales``) and compute only what a
report reads: none of them ranks every row, and the title total is attached
only where a report shows it. ``*_SQL`` constants state each report over the
raw tables for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import sum_as
from salescope.functions.predicates import contains, equals, in_year, since_year
from salescope.operators.ranking import number_rows, rank_of_rows, top_k
from salescope.operators.shares import share_of_total
from salescope.operators.totals import dimension_total, leaderboard
from salescope.plans.sheet import ENRICHED_SALES_CTE, RANK_ORDER, TYPED_COLUMNS, TYPED_SALES_CTE, with_global_sales

REGION_MEASURES = ("na_sales", "eu_sales", "jp_sales", "other_sales")

# Sheet order: stated rank, then every other typed column, NULLs last.
SOURCE_RANK_ORDER = tuple((c, False) for c in TYPED_COLUMNS)


def top_by_source_rank(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows the sheet ranks best by its own stated rank."""
    return top_k(typed, SOURCE_RANK_ORDER, k)


def top_in_genre(typed: DataFrame, text: str = "Action", k: int = 10) -> DataFrame:
    """The best ``k`` rows by stated rank among genres containing ``text`` (filter first)."""
    return top_k(typed.where(contains("genre", text)), SOURCE_RANK_ORDER, k)


def top_titles(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling titles by title total over all platforms and years."""
    return leaderboard(typed, "name", k, "total_sales")


def genre_totals(typed: DataFrame) -> DataFrame:
    """Every genre with its total, best first (no cut)."""
    return leaderboard(typed, "genre", None, "total_sales")


def top_platforms(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` platforms with the highest totals."""
    return leaderboard(typed, "platform", k, "platform_total_sales")


def top_publishers(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` publishers with the highest totals."""
    return leaderboard(typed, "publisher", k, "publisher_total_sales")


_RANKED_COLUMNS = ("rank", "name", "platform", "global_sales", "year")


def top_ranked(typed: DataFrame, k: int = 10) -> DataFrame:
    """Rows ranked 1..k by recomputed sales.

    The first ``k`` rows of the all-time order are exactly ranks 1..k, so this is
    a top-k (each partition keeps its best ``k``) numbered afterwards; nothing
    ranks the whole table.
    """
    best = top_k(with_global_sales(typed), RANK_ORDER, k)
    return number_rows(best, RANK_ORDER, "rank").select(*_RANKED_COLUMNS)


def top_ranked_since(typed: DataFrame, year: int = 2010, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked rows released from ``year`` on, with their all-time rank.

    The ``k`` rows are found with a top-k on the filtered rows; their all-time
    ranks come from one counting pass over all rows (``rank_of_rows``).
    """
    rows = with_global_sales(typed)
    chosen = top_k(rows.where(since_year("year", year)), RANK_ORDER, k)
    return rank_of_rows(rows, chosen, RANK_ORDER, "rank").select(*_RANKED_COLUMNS)


def top_on_platform(typed: DataFrame, platform: str = "PS4", k: int = 10) -> DataFrame:
    """The ``k`` best-selling release rows on one platform, not grouped by title."""
    rows = with_global_sales(typed).where(equals("platform", platform))
    return top_k(rows.select("name", "platform", "global_sales"), [("global_sales", True), ("name", False)], k)


def top_titles_of_year(typed: DataFrame, year: int = 2001, k: int = 10) -> DataFrame:
    """Titles released in ``year``, ranked by their all-time title total."""
    released = typed.where(in_year("year", year)).select("name", "year").distinct()
    totals = dimension_total(typed, "name", "game_total_sales")
    listed = released.join(totals, "name", "left").select("name", "year", "game_total_sales")
    return top_k(listed, [("game_total_sales", True), ("name", False)], k)


def top_genre_year(typed: DataFrame, year: int = 2010, genre: str = "Action", k: int = 10) -> DataFrame:
    """Titles by worldwide sales of their releases in one exact genre and year."""
    rows = with_global_sales(typed).where(in_year("year", year) & equals("genre", genre))
    sums = rows.groupBy("name").agg(sum_as("global_sales").alias("total_sales"))
    return top_k(sums, [("total_sales", True), ("name", False)], k)


def top_region_year(typed: DataFrame, year: int = 2012, region: str = "eu_sales", k: int = 10) -> DataFrame:
    """Titles by one region's sales of their releases in one year."""
    if region not in REGION_MEASURES:
        raise ValueError(f"region must be one of {REGION_MEASURES}")
    sums = typed.where(in_year("year", year)).groupBy("name").agg(sum_as(region).alias("region_total"))
    return top_k(sums, [("region_total", True), ("name", False)], k)


def publisher_trend(typed: DataFrame, publisher: str = "Activision") -> DataFrame:
    """One publisher's worldwide sales per release year, newest first, NULL year last."""
    rows = with_global_sales(typed).where(equals("publisher", publisher))
    sums = rows.groupBy("year", "publisher").agg(sum_as("global_sales").alias("total_sales"))
    return sums.orderBy(F.desc_nulls_last("year"))


def most_released_title(typed: DataFrame) -> DataFrame:
    """One row: the non-NULL title with the most rows (ties to the smallest name)."""
    counts = typed.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("_rows"))
    return top_k(counts, [("_rows", True), ("name", False)], 1).select("name")


def title_lookup(typed: DataFrame, title: str | None = None) -> DataFrame:
    """Every row of one title with its release year, repeats kept, unordered.

    Without ``title``, the most-released title is looked up (a one-row semi-join).
    """
    if title is not None:
        return typed.where(equals("name", title)).select("name", "year")
    return typed.join(F.broadcast(most_released_title(typed)), "name", "left_semi").select("name", "year")


def titles_per_year(typed: DataFrame) -> DataFrame:
    """Distinct non-NULL titles per release year, newest first, NULL year last."""
    counts = typed.groupBy("year").agg(F.count_distinct("name").alias("titles"))
    return counts.orderBy(F.desc_nulls_last("year"))


def top_platform_shares(typed: DataFrame, k: int = 10) -> DataFrame:
    """Each top-``k`` platform's share of the top-``k`` platforms' combined sales."""
    return share_of_total(top_platforms(typed, k), "platform", "platform_total_sales")


def top_publisher_shares(typed: DataFrame, k: int = 10) -> DataFrame:
    """Each top-``k`` publisher's share of the top-``k`` publishers' combined sales."""
    return share_of_total(top_publishers(typed, k), "publisher", "publisher_total_sales")


def top_on_platform_shares(typed: DataFrame, platform: str = "PS4", k: int = 10) -> DataFrame:
    """Each title's part of the combined sales of a platform's best ``k`` rows."""
    return share_of_total(top_on_platform(typed, platform, k), "name", "global_sales")


def top_titles_of_year_shares(typed: DataFrame, year: int = 2001, k: int = 10) -> DataFrame:
    """Each listed title's all-time total as a part of the listed titles' sum."""
    return share_of_total(top_titles_of_year(typed, year, k), "name", "game_total_sales")


def platform_colours(typed: DataFrame, platforms: DataFrame, k: int = 10) -> DataFrame:
    """Top-ranked rows with the chart colour of their own platform (NULL if unknown)."""
    colours = platforms.select("platform", "colour")
    return top_ranked(typed, k).join(colours, "platform", "left").select(*_RANKED_COLUMNS, "colour")


# ---------------------------------------------------------------- SQL statements of the results

_TYPED = "WITH " + TYPED_SALES_CTE + "\n"
_ENRICHED = "WITH " + ENRICHED_SALES_CTE + "\n"
_ALL_TYPED = ", ".join(f"{c} ASC NULLS LAST" for c in TYPED_COLUMNS)
_GROUP_TOTAL = "CAST(SUM(na_sales) + SUM(eu_sales) + SUM(jp_sales) + SUM(other_sales) AS DECIMAL(38,2))"


def _leaderboard_sql(key: str, out: str, k: int | None) -> str:
    limit = f" LIMIT {k}" if k is not None else ""
    return (
        _TYPED
        + f"SELECT {key}, CASE WHEN {key} IS NOT NULL THEN {_GROUP_TOTAL} END AS {out} FROM typed "
        f"GROUP BY {key} ORDER BY {out} DESC NULLS LAST, {key} ASC NULLS LAST{limit}"
    )


TOP_BY_SOURCE_RANK_SQL = _TYPED + f"SELECT * FROM typed ORDER BY {_ALL_TYPED} LIMIT 10"
TOP_IN_GENRE_SQL = _TYPED + f"SELECT * FROM typed WHERE contains(genre, 'Action') ORDER BY {_ALL_TYPED} LIMIT 10"
TOP_TITLES_SQL = _leaderboard_sql("name", "total_sales", 10)
GENRE_TOTALS_SQL = _leaderboard_sql("genre", "total_sales", None)
TOP_PLATFORMS_SQL = _leaderboard_sql("platform", "platform_total_sales", 10)
TOP_PUBLISHERS_SQL = _leaderboard_sql("publisher", "publisher_total_sales", 10)
TOP_RANKED_SQL = _ENRICHED + "SELECT rank, name, platform, global_sales, year FROM enriched WHERE rank <= 10"
TOP_RANKED_SINCE_2010_SQL = (
    _ENRICHED
    + "SELECT rank, name, platform, global_sales, year FROM enriched "
    "WHERE year >= DATE '2010-01-01' ORDER BY rank LIMIT 10"
)
TOP_ON_PQ4_SQL = (
    _ENRICHED
    + "SELECT name, platform, global_sales FROM enriched WHERE platform = 'PQ4' "
    "ORDER BY global_sales DESC NULLS LAST, name ASC NULLS LAST LIMIT 10"
)
TOP_TITLES_OF_2001_SQL = (
    _ENRICHED
    + "SELECT DISTINCT name, year, game_total_sales FROM enriched WHERE year = DATE '2001-01-01' "
    "ORDER BY game_total_sales DESC NULLS LAST, name ASC NULLS LAST LIMIT 10"
)
TOP_ACTION_TITLES_OF_2010_SQL = (
    _ENRICHED
    + "SELECT name, CAST(SUM(global_sales) AS DECIMAL(38,2)) AS total_sales FROM enriched "
    "WHERE year = DATE '2010-01-01' AND genre = 'Action' GROUP BY name "
    "ORDER BY total_sales DESC NULLS LAST, name ASC NULLS LAST LIMIT 10"
)
TOP_EU_TITLES_OF_2012_SQL = (
    _TYPED
    + "SELECT name, CAST(SUM(eu_sales) AS DECIMAL(38,2)) AS region_total FROM typed "
    "WHERE year = DATE '2012-01-01' GROUP BY name "
    "ORDER BY region_total DESC NULLS LAST, name ASC NULLS LAST LIMIT 10"
)
KESTREL_TREND_SQL = (
    _ENRICHED
    + "SELECT year, publisher, CAST(SUM(global_sales) AS DECIMAL(38,2)) AS total_sales FROM enriched "
    "WHERE publisher = 'Kestrel Interactive' GROUP BY year, publisher ORDER BY year DESC NULLS LAST"
)
MOST_RELEASED_TITLE_ROWS_SQL = (
    _TYPED
    + "SELECT name, year FROM typed WHERE name = (SELECT name FROM typed WHERE name IS NOT NULL "
    "GROUP BY name ORDER BY count(*) DESC, name ASC LIMIT 1)"
)
TITLES_PER_YEAR_SQL = (
    _TYPED + "SELECT year, count(DISTINCT name) AS titles FROM typed GROUP BY year ORDER BY year DESC NULLS LAST"
)


def _share_sql(top_sql_body: str, label: str, value: str) -> str:
    return (
        top_sql_body
        + f"SELECT {label}, {value}, CAST({value} AS DOUBLE) / "
        f"NULLIF(CAST(SUM({value}) OVER () AS DOUBLE), 0) AS share FROM top"
    )


TOP_PUBLISHER_SHARES_SQL = _share_sql(
    "WITH "
    + TYPED_SALES_CTE
    + f""", top AS (SELECT publisher, CASE WHEN publisher IS NOT NULL THEN {_GROUP_TOTAL} END AS publisher_total_sales
  FROM typed GROUP BY publisher ORDER BY publisher_total_sales DESC NULLS LAST, publisher ASC NULLS LAST LIMIT 10)
""",
    "publisher",
    "publisher_total_sales",
)
TOP_PLATFORM_SHARES_SQL = _share_sql(
    "WITH "
    + TYPED_SALES_CTE
    + f""", top AS (SELECT platform, CASE WHEN platform IS NOT NULL THEN {_GROUP_TOTAL} END AS platform_total_sales
  FROM typed GROUP BY platform ORDER BY platform_total_sales DESC NULLS LAST, platform ASC NULLS LAST LIMIT 10)
""",
    "platform",
    "platform_total_sales",
)
TOP_ON_PQ4_SHARES_SQL = _share_sql(
    "WITH "
    + ENRICHED_SALES_CTE
    + """, rows AS (SELECT name, platform, global_sales FROM enriched WHERE platform = 'PQ4'
  ORDER BY global_sales DESC NULLS LAST, name ASC NULLS LAST LIMIT 10),
top AS (SELECT name, CAST(SUM(global_sales) AS DECIMAL(38,2)) AS global_sales FROM rows GROUP BY name)
""",
    "name",
    "global_sales",
)
TOP_TITLES_OF_2001_SHARES_SQL = _share_sql(
    "WITH "
    + ENRICHED_SALES_CTE
    + """, top AS (SELECT DISTINCT name, year, game_total_sales FROM enriched WHERE year = DATE '2001-01-01'
  ORDER BY game_total_sales DESC NULLS LAST, name ASC NULLS LAST LIMIT 10)
""",
    "name",
    "game_total_sales",
)
PLATFORM_COLOURS_SQL = (
    _ENRICHED
    + "SELECT r.rank, r.name, r.platform, r.global_sales, r.year, p.colour FROM enriched r "
    "LEFT JOIN platform_info p ON r.platform = p.platform WHERE r.rank <= 10"
)
