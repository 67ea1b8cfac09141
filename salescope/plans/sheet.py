"""The sales sheet pipeline: raw text → typed rows → enriched rows.

``typed_sales`` parses the eleven text columns; ``enriched_sales`` recomputes
each row's worldwide sales, numbers all rows by it and attaches the title,
publisher, platform and genre totals. The ``*_SQL`` constants state the same
results in plain SQL over the raw tables (``game_sales`` and friends); they
serve as independent checks of the DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.measures import REGION_COLUMNS, row_total
from salescope.functions.parsing import DEFAULT_MEASURE_TYPE, parse_decimal, parse_int, parse_year
from salescope.operators.ranking import Order, global_rank
from salescope.operators.totals import attach_dimension_totals, dimension_totals

TYPED_COLUMNS = (
    "source_rank",
    "name",
    "platform",
    "year",
    "genre",
    "publisher",
    "na_sales",
    "eu_sales",
    "jp_sales",
    "other_sales",
    "reported_sales",
)

ENRICHED_COLUMNS = (
    "rank",
    "name",
    "platform",
    "year",
    "genre",
    "publisher",
    "na_sales",
    "eu_sales",
    "jp_sales",
    "other_sales",
    "global_sales",
    "game_total_sales",
    "publisher_total_sales",
    "platform_total_sales",
    "genre_total_sales",
)

# The all-time order of release rows: best recomputed sales first, then the
# sheet's own rank, title, platform and year; NULLs last throughout. The other
# typed columns follow only to break the remaining ties, so the numbering is the
# same on every run and partitioning, up to rows identical in every column.
RANK_ORDER: Order = (
    ("global_sales", True),
    ("source_rank", False),
    ("name", False),
    ("platform", False),
    ("year", False),
    ("genre", False),
    ("publisher", False),
    ("na_sales", False),
    ("eu_sales", False),
    ("jp_sales", False),
    ("other_sales", False),
    ("reported_sales", False),
)

TOTAL_COLUMNS = {
    "name": "game_total_sales",
    "publisher": "publisher_total_sales",
    "platform": "platform_total_sales",
    "genre": "genre_total_sales",
}


def typed_sales(raw: DataFrame, drop_incomplete: bool = False, dtype: str = DEFAULT_MEASURE_TYPE) -> DataFrame:
    """Typed sales rows, one per sheet row; unreadable text becomes NULL.

    ``drop_incomplete`` removes rows with a NULL in any column. ``dtype`` is the
    measure type; ``double`` is available but sums then depend on addition order.
    """
    typed = raw.select(
        parse_int("rank").alias("source_rank"),
        F.col("name"),
        F.col("platform"),
        parse_year("year").alias("year"),
        F.col("genre"),
        F.col("publisher"),
        parse_decimal("na_sales", dtype).alias("na_sales"),
        parse_decimal("eu_sales", dtype).alias("eu_sales"),
        parse_decimal("jp_sales", dtype).alias("jp_sales"),
        parse_decimal("other_sales", dtype).alias("other_sales"),
        parse_decimal("global_sales", dtype).alias("reported_sales"),
    )
    return complete_rows(typed) if drop_incomplete else typed


def complete_rows(typed: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with a value in every column (or every column of ``subset``); repeats kept."""
    return typed.dropna(how="any", subset=list(subset) if subset else None)


def with_global_sales(typed: DataFrame) -> DataFrame:
    """Add ``global_sales``: the four regions added, NULL when any region is NULL."""
    return typed.withColumn("global_sales", row_total(REGION_COLUMNS))


def enriched_sales(typed: DataFrame, partitions: int | None = None) -> DataFrame:
    """The fifteen-column enriched table: rank, the typed row, and four dimension totals.

    The rank is a gap-free 1..N over all rows (see ``global_rank``), whose
    sorted ranges are checkpointed once. All four dimension totals come from
    one partial-then-final aggregate over those rows (each row feeds its four
    groups), checkpointed in turn because it is small and read by four joins.
    The ranked rows are thus read three times in all: per-range counts, totals
    and the joined output.
    """
    ranked = global_rank(with_global_sales(typed), RANK_ORDER, "rank", partitions)
    totals = dimension_totals(ranked, tuple(TOTAL_COLUMNS)).checkpoint(eager=True)
    return attach_dimension_totals(ranked, totals, TOTAL_COLUMNS).select(*ENRICHED_COLUMNS)


_INT_RE = r"'^\s*([+-]?[0-9]+)\s*$'"
_YEAR_RE = r"'^\s*([0-9]{4})\s*$'"
_DEC_RE = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*$'"


def _dec_sql(c: str, alias: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, {_DEC_RE}, 1), '') AS DECIMAL(18,2)) AS {alias}"


# Typed sheet rows, as a reusable WITH clause over the raw game_sales table.
TYPED_SALES_CTE = f"""typed AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(rank, {_INT_RE}, 1), '') AS INTEGER) AS source_rank,
         name, platform,
         TRY_CAST(NULLIF(regexp_extract(year, {_YEAR_RE}, 1), '') || '-01-01' AS DATE) AS year,
         genre, publisher,
         {_dec_sql('na_sales', 'na_sales')},
         {_dec_sql('eu_sales', 'eu_sales')},
         {_dec_sql('jp_sales', 'jp_sales')},
         {_dec_sql('other_sales', 'other_sales')},
         {_dec_sql('global_sales', 'reported_sales')}
  FROM game_sales
)"""

_TOTAL_SQL = (
    "CAST(SUM(na_sales) OVER {w} + SUM(eu_sales) OVER {w} + SUM(jp_sales) OVER {w} "
    "+ SUM(other_sales) OVER {w} AS DECIMAL(38,2))"
)

# Enriched rows stated with windows (fine for checking, not how the plan runs).
ENRICHED_SALES_CTE = (
    TYPED_SALES_CTE
    + """,
enriched AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY global_sales DESC NULLS LAST, source_rank ASC NULLS LAST,
                            name ASC NULLS LAST, platform ASC NULLS LAST, year ASC NULLS LAST,
                            genre ASC NULLS LAST, publisher ASC NULLS LAST, na_sales ASC NULLS LAST,
                            eu_sales ASC NULLS LAST, jp_sales ASC NULLS LAST, other_sales ASC NULLS LAST,
                            reported_sales ASC NULLS LAST) AS BIGINT) AS rank,
         name, platform, year, genre, publisher, na_sales, eu_sales, jp_sales, other_sales, global_sales,
         CASE WHEN name IS NOT NULL THEN """
    + _TOTAL_SQL.format(w="n")
    + """ END AS game_total_sales,
         CASE WHEN publisher IS NOT NULL THEN """
    + _TOTAL_SQL.format(w="p")
    + """ END AS publisher_total_sales,
         CASE WHEN platform IS NOT NULL THEN """
    + _TOTAL_SQL.format(w="f")
    + """ END AS platform_total_sales,
         CASE WHEN genre IS NOT NULL THEN """
    + _TOTAL_SQL.format(w="g")
    + """ END AS genre_total_sales
  FROM (SELECT *, CAST(na_sales + eu_sales + jp_sales + other_sales AS DECIMAL(38,2)) AS global_sales FROM typed) t
  WINDOW n AS (PARTITION BY name), p AS (PARTITION BY publisher),
         f AS (PARTITION BY platform), g AS (PARTITION BY genre)
)"""
)

TYPED_SALES_SQL = "WITH " + TYPED_SALES_CTE + "\nSELECT * FROM typed"

ENRICHED_SALES_SQL = "WITH " + ENRICHED_SALES_CTE + "\nSELECT * FROM enriched"

COMPLETE_ROWS_SQL = (
    "WITH "
    + TYPED_SALES_CTE
    + "\nSELECT * FROM typed WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in TYPED_COLUMNS)
)
