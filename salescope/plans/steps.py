"""Each pipeline step run on its own over the whole sheet.

The enriched table and the reports are built from these steps; running one
alone shows what it does to every row of real data (how many ranks fail to
parse, what a join attaches, how a filter cuts), which is how a step is
checked before it is trusted inside a longer plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.measures import REGION_COLUMNS, group_total, row_total, sum_as
from salescope.functions.parsing import format_year, parse_decimal, parse_int, parse_year
from salescope.functions.predicates import contains, date_text_contains, equals, in_year, since_year
from salescope.operators.ranking import global_rank, top_k
from salescope.operators.shares import share_of_total
from salescope.operators.totals import dimension_total
from salescope.plans.sheet import RANK_ORDER, TYPED_COLUMNS, TYPED_SALES_CTE, with_global_sales
from salescope.sources.catalog import materialize, read_table, register_view
from salescope.sources.storage import stored

MEASURE_CELLS = ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")


def sql_over_view(spark: SparkSession, raw: DataFrame, view: str) -> DataFrame:
    """Name the raw rows as a session view and select them back with SQL."""
    register_view(raw, view)
    return spark.sql(f"SELECT * FROM {view}")


def stored_table(typed: DataFrame, table: str, path: str) -> DataFrame:
    """Store typed rows as a Parquet catalog table (created once) and read it back by name."""
    return materialize(typed, table, mode="ignore", path=path)


def table_by_name(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table)


def project(typed: DataFrame) -> DataFrame:
    """Pick and reorder columns."""
    return typed.select("name", "platform", "year", "genre")


def rename(typed: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns (default: the stated total and the stated rank)."""
    return typed.withColumnsRenamed(dict(mapping or {"reported_sales": "stated_total", "source_rank": "stated_rank"}))


def derive_column(typed: DataFrame) -> DataFrame:
    """Add the recomputed worldwide sales beside the typed columns."""
    return with_global_sales(typed)


def filter_equals(typed: DataFrame, platform: str) -> DataFrame:
    return typed.where(equals("platform", platform))


def filter_contains(typed: DataFrame, text: str) -> DataFrame:
    return typed.where(contains("genre", text))


def filter_since_year(typed: DataFrame, year: int) -> DataFrame:
    return typed.where(since_year("year", year))


def filter_in_year(typed: DataFrame, year: int) -> DataFrame:
    return typed.where(in_year("year", year))


def filter_date_text(typed: DataFrame, text: str) -> DataFrame:
    return typed.where(date_text_contains("year", text))


def filter_and(typed: DataFrame, year: int, genre: str) -> DataFrame:
    return typed.where(in_year("year", year) & equals("genre", genre))


def filter_after_agg(typed: DataFrame, publisher: str) -> DataFrame:
    """Sum worldwide sales per (year, publisher), then keep one publisher's groups."""
    sums = with_global_sales(typed).groupBy("year", "publisher").agg(sum_as("global_sales").alias("total_sales"))
    return sums.where(equals("publisher", publisher))


def cast_int(raw: DataFrame) -> DataFrame:
    """Each stated rank beside its parsed integer."""
    return raw.select("rank", parse_int("rank").alias("source_rank"))


def cast_year_date(raw: DataFrame) -> DataFrame:
    """Each year cell beside its parsed date (1 January)."""
    return raw.select("year", parse_year("year").alias("year_date"))


def cast_measures(raw: DataFrame, dtype: str = "decimal(18,2)") -> DataFrame:
    """The five sales cells parsed as numbers."""
    return raw.select(*[parse_decimal(c, dtype).alias(c) for c in MEASURE_CELLS])


def year_text(typed: DataFrame) -> DataFrame:
    """Each row's release year rendered as four digits."""
    return typed.select("name", format_year("year").alias("year_text"))


def with_row_total(typed: DataFrame) -> DataFrame:
    """Rows with the four regions added (NULL when any region is NULL)."""
    return typed.select("source_rank", "name", *REGION_COLUMNS, row_total().alias("global_sales"))


def group_totals_by(typed: DataFrame, key: str) -> DataFrame:
    """Group total per value of ``key`` (NULL key its own group)."""
    return typed.groupBy(key).agg(group_total().alias("total_sales"))


def sum_by_key(typed: DataFrame, key: str, measure: str) -> DataFrame:
    return typed.groupBy(key).agg(sum_as(measure).alias(f"total_{measure}"))


def sum_by_keys(typed: DataFrame, keys: list[str], measure: str) -> DataFrame:
    return with_global_sales(typed).groupBy(*keys).agg(sum_as(measure).alias(f"total_{measure}"))


def count_distinct(typed: DataFrame, key: str, col: str) -> DataFrame:
    return typed.groupBy(key).agg(F.count_distinct(col).alias(f"distinct_{col}"))


def distinct_rows(typed: DataFrame, cols: list[str]) -> DataFrame:
    return typed.select(*cols).distinct()


def attach_one_total(typed: DataFrame, dim: str, out: str) -> DataFrame:
    """Typed rows with one dimension's total attached (NULL key, NULL total).

    The totals are stored first: a small table's size is then known to the planner,
    which sends it to all tasks instead of shuffling every row by a key of few values.
    """
    return typed.join(stored(dimension_total(typed, dim, out), f"{dim}-totals"), dim, "left").select(*TYPED_COLUMNS, out)


def ranked_rows(typed: DataFrame) -> DataFrame:
    """Every row with its gap-free all-time rank."""
    ranked = global_rank(with_global_sales(typed), RANK_ORDER, "rank")
    return ranked.select("rank", "name", "platform", "year", "global_sales")


def sort_desc(typed: DataFrame) -> DataFrame:
    """All rows, best recomputed sales first (a full distributed sort)."""
    return top_k(with_global_sales(typed), RANK_ORDER, None)


def bottom_k(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest stated ranks."""
    return top_k(typed, [("source_rank", False), *[(c, False) for c in TYPED_COLUMNS[1:]]], k)


def top_k_rows(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest recomputed sales."""
    return top_k(with_global_sales(typed), RANK_ORDER, k)


def genre_shares(typed: DataFrame) -> DataFrame:
    """Each genre's share of all recomputed worldwide sales."""
    return share_of_total(with_global_sales(typed).select("genre", "global_sales"), "genre", "global_sales")


def platform_colour_labels(typed: DataFrame, platforms: DataFrame) -> DataFrame:
    """Every row's platform colour by its platform code; unknown codes get none."""
    return typed.join(platforms.select("platform", "colour"), "platform", "left").select("name", "platform", "colour")


# ---------------------------------------------------------------- SQL statements of the results

_T = "WITH " + TYPED_SALES_CTE + "\n"
_G = "CAST(na_sales + eu_sales + jp_sales + other_sales AS DECIMAL(38,2))"
_INT = r"'^\s*([+-]?[0-9]+)\s*$'"
_YEAR = r"'^\s*([0-9]{4})\s*$'"
_DEC = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*$'"
_GT = "CAST(SUM(na_sales) + SUM(eu_sales) + SUM(jp_sales) + SUM(other_sales) AS DECIMAL(38,2))"
_ORDER = ", ".join(
    ["global_sales DESC NULLS LAST"] + [f"{c} ASC NULLS LAST" for c, _ in RANK_ORDER[1:]]
)

RAW_ROWS_SQL = "SELECT * FROM game_sales"
TYPED_ROWS_SQL = _T + "SELECT * FROM typed"
PROJECT_SQL = _T + "SELECT name, platform, year, genre FROM typed"
RENAME_SQL = (
    _T
    + "SELECT source_rank AS stated_rank, name, platform, year, genre, publisher, na_sales, eu_sales, jp_sales, "
    "other_sales, reported_sales AS stated_total FROM typed"
)
DERIVE_COLUMN_SQL = _T + f"SELECT *, {_G} AS global_sales FROM typed"
FILTER_EQUALS_PQ4_SQL = _T + "SELECT * FROM typed WHERE platform = 'PQ4'"
FILTER_CONTAINS_ACTION_SQL = _T + "SELECT * FROM typed WHERE contains(genre, 'Action')"
FILTER_SINCE_2010_SQL = _T + "SELECT * FROM typed WHERE year >= DATE '2010-01-01'"
FILTER_IN_2012_SQL = _T + "SELECT * FROM typed WHERE year >= DATE '2012-01-01' AND year < DATE '2013-01-01'"
FILTER_DATE_TEXT_2001_SQL = _T + "SELECT * FROM typed WHERE contains(strftime(year, '%Y-%m-%d'), '2001')"
FILTER_AND_SQL = _T + "SELECT * FROM typed WHERE year = DATE '2010-01-01' AND genre = 'Action'"
FILTER_AFTER_AGG_SQL = (
    _T
    + f"SELECT year, publisher, CAST(SUM({_G}) AS DECIMAL(38,2)) AS total_sales FROM typed "
    "GROUP BY year, publisher HAVING publisher = 'Kestrel Interactive'"
)
CAST_INT_SQL = f"SELECT rank, TRY_CAST(NULLIF(regexp_extract(rank, {_INT}, 1), '') AS INTEGER) AS source_rank FROM game_sales"
CAST_YEAR_DATE_SQL = (
    f"SELECT year, TRY_CAST(NULLIF(regexp_extract(year, {_YEAR}, 1), '') || '-01-01' AS DATE) AS year_date FROM game_sales"
)
CAST_MEASURES_SQL = "SELECT " + ", ".join(
    f"TRY_CAST(NULLIF(regexp_extract({c}, {_DEC}, 1), '') AS DECIMAL(18,2)) AS {c}" for c in MEASURE_CELLS
) + " FROM game_sales"
FORMAT_YEAR_SQL = _T + "SELECT name, strftime(year, '%Y') AS year_text FROM typed"
ROW_TOTAL_SQL = _T + f"SELECT source_rank, name, na_sales, eu_sales, jp_sales, other_sales, {_G} AS global_sales FROM typed"
GROUP_TOTAL_SQL = _T + f"SELECT publisher, {_GT} AS total_sales FROM typed GROUP BY publisher"
SUM_BY_KEY_SQL = _T + "SELECT name, CAST(SUM(eu_sales) AS DECIMAL(38,2)) AS total_eu_sales FROM typed GROUP BY name"
SUM_BY_KEYS_SQL = (
    _T + f"SELECT year, publisher, CAST(SUM({_G}) AS DECIMAL(38,2)) AS total_global_sales FROM typed GROUP BY year, publisher"
)
COUNT_DISTINCT_SQL = _T + "SELECT year, count(DISTINCT name) AS distinct_name FROM typed GROUP BY year"
DISTINCT_ROWS_SQL = _T + "SELECT DISTINCT name, year FROM typed"


def attach_total_sql(dim: str, out: str) -> str:
    return (
        _T
        + f"SELECT t.*, s.{out} FROM typed t LEFT JOIN (SELECT {dim}, {_GT} AS {out} FROM typed "
        f"WHERE {dim} IS NOT NULL GROUP BY {dim}) s ON t.{dim} = s.{dim}"
    )


GLOBAL_RANK_SQL = (
    _T
    + f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_ORDER}) AS BIGINT) AS rank, name, platform, year, global_sales "
    f"FROM (SELECT *, {_G} AS global_sales FROM typed)"
)
SORT_DESC_SQL = _T + f"SELECT *, {_G} AS global_sales FROM typed"
BOTTOM_K_SQL = (
    _T + "SELECT * FROM typed ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in TYPED_COLUMNS) + " LIMIT 10"
)
TOP_K_SQL = _T + f"SELECT * FROM (SELECT *, {_G} AS global_sales FROM typed) ORDER BY {_ORDER} LIMIT 10"
GENRE_SHARES_SQL = (
    _T
    + f"""SELECT genre, global_sales, CAST(global_sales AS DOUBLE) / NULLIF(CAST(SUM(global_sales) OVER () AS DOUBLE), 0) AS share
FROM (SELECT genre, CAST(SUM({_G}) AS DECIMAL(38,2)) AS global_sales FROM typed GROUP BY genre)"""
)
PLATFORM_COLOUR_LABELS_SQL = (
    _T + "SELECT t.name, t.platform, p.colour FROM typed t LEFT JOIN platform_info p ON t.platform = p.platform"
)
