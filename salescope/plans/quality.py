"""Data-quality checks on the raw sheet and its typed rows.

They turn what the sheet's author checked by eye into table-scale operators:
stated totals that disagree with their regions, titles with several release
years, unreadable cells, repeated rows, spelling variants and unknown codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.measures import REGION_COLUMNS, row_total
from salescope.functions.parsing import fails_to_parse, parse_decimal, parse_int, parse_year
from salescope.functions.text import fold, strip_space
from salescope.operators.totals import by_dimension
from salescope.plans.sheet import TYPED_COLUMNS, TYPED_SALES_CTE, typed_sales
from salescope.sources.storage import stored
from salescope.sources.tables import SHEET_COLUMNS

_MEASURE_CELLS = ("na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales")
# Sheet columns whose text has a parse rule, in sheet order.
PARSED_CELLS = ("rank", "year", *_MEASURE_CELLS)


def _parsed(raw_col: str):
    if raw_col == "rank":
        return parse_int(raw_col)
    if raw_col == "year":
        return parse_year(raw_col)
    return parse_decimal(raw_col)


def bad_cell(raw_col: str):
    """True when the cell has text its parse rule cannot read; always false for free text."""
    if raw_col not in PARSED_CELLS:
        return F.lit(False)
    return fails_to_parse(raw_col, _parsed(raw_col))


def total_mismatches(typed: DataFrame) -> DataFrame:
    """Rows whose stated worldwide total differs from their four regions added.

    Two NULLs are equal, one NULL is a difference; ``difference`` is stated minus
    recomputed and NULL when either is NULL.
    """
    recomputed = row_total(REGION_COLUMNS)
    return (
        typed.withColumn("recomputed_sales", recomputed)
        .where(~F.col("reported_sales").eqNullSafe(F.col("recomputed_sales")))
        .select(
            "source_rank",
            "name",
            "platform",
            "year",
            "reported_sales",
            "recomputed_sales",
            (F.col("reported_sales") - F.col("recomputed_sales")).cast("decimal(38,2)").alias("difference"),
        )
    )


def multi_year_titles(typed: DataFrame) -> DataFrame:
    """Titles released in two or more distinct (non-NULL) years, with the count."""
    return (
        typed.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("year").alias("years"))
        .where(F.col("years") >= 2)
    )


def null_profile_counts(raw: DataFrame) -> DataFrame:
    """One row: total rows, and per sheet column its missing and unparseable counts.

    A global aggregate: partial counts per task, then one merge of a row per task.
    It is also valid on a stream, where it becomes a running count.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in SHEET_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        aggs.append(F.count(F.when(bad_cell(c), 1)).alias(f"{c}__bad"))
    return raw.agg(*aggs)


def unpivot_profile(counts: DataFrame) -> DataFrame:
    """Turn the one-row counts of ``null_profile_counts`` into one row per sheet column."""
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"{c}__null").alias("null_values"),
                F.col(f"{c}__bad").alias("bad_values"),
            )
            for c in SHEET_COLUMNS
        ]
    )
    return counts.select(F.explode(rows).alias("_r")).select("_r.*")


def null_profile(raw: DataFrame) -> DataFrame:
    """Per sheet column: rows, missing values and values that fail their parse rule."""
    return unpivot_profile(null_profile_counts(raw))


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Sheet rows occurring more than once (all eleven values equal, NULLs equal), with copies."""
    return (
        raw.groupBy(*SHEET_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )


def conflicting_releases(typed: DataFrame) -> DataFrame:
    """Releases (name, platform, year) carried by two or more distinct typed rows."""
    keys = ("name", "platform", "year")
    present = typed.dropna(how="any", subset=list(keys)).distinct()
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)


def stated_rank_problems(typed: DataFrame) -> DataFrame:
    """Stated ranks shared by two or more distinct typed rows."""
    distinct_rows = typed.where(F.col("source_rank").isNotNull()).distinct()
    return (
        distinct_rows.groupBy("source_rank").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    )


SPELLED_COLUMNS = ("name", "platform", "genre", "publisher")


def spelling_variants(raw: DataFrame) -> DataFrame:
    """Values spelled several ways that fold (trim + lower-case) to the same text.

    ``collect_set`` runs partially per task, so a very common value contributes
    only its few distinct spellings to the shuffle.
    """
    cells = by_dimension(raw, SPELLED_COLUMNS).where(F.col("value").isNotNull())
    return (
        cells.withColumnRenamed("dimension", "column_name")
        .withColumn("folded", fold("value"))
        .groupBy("column_name", "folded")
        .agg(F.array_sort(F.collect_set("value")).alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("spellings") >= 2)
    )


def clean_sales_sheet(raw: DataFrame) -> DataFrame:
    """Typed rows with repaired text: one spelling per value, no marks for missing values, no repeats.

    Surrounding white space goes; empty text and ``N/A`` become NULL, as does a publisher
    ``Unknown``. Values that differ only in case take their commonest spelling, ties to
    the greatest. A comma before one or two final digits of a sales figure is a decimal
    point. Only the spellings to replace are stored and joined, so most rows match none.
    """
    missing = {"publisher": ["", "n/a", "unknown"]}
    text = {c: F.when(~fold(c).isin(missing.get(c, ["", "n/a"])), strip_space(c)) for c in SPELLED_COLUMNS}
    sales = {c: F.regexp_replace(c, r",([0-9]{1,2}\s*)$", ".$1") for c in (*REGION_COLUMNS, "global_sales")}
    rows = typed_sales(raw.withColumns(text | sales))
    counted = by_dimension(rows, SPELLED_COLUMNS).where("value is not null").groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
    common = Window.partitionBy("dimension", F.lower("value")).orderBy(F.desc("n"), F.desc("value"))
    replaced = stored(counted.withColumn("spelling", F.first("value").over(common)).where("value <> spelling"), "spellings")
    for column in SPELLED_COLUMNS:
        of_column = replaced.where(F.col("dimension") == column).select(F.col("value").alias(column), "spelling")
        rows = rows.join(of_column, column, "left").withColumn(column, F.coalesce("spelling", column)).drop("spelling")
    return rows.select(*TYPED_COLUMNS).distinct()


FILLED_FROM_TITLE = ("year", "genre", "publisher")


def commonest_values(rows: DataFrame, keys: list[str], columns: tuple[str, ...]) -> DataFrame:
    """Per group of ``keys``, the commonest value of each column, NULLs aside; ties to the smallest.

    Groups with NULL in a key are left out. Values are counted before they are gathered by group.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns)))
    counted = rows.dropna(subset=keys).select(*keys, cells.alias("c")).where("c.value is not null").groupBy(*keys, "c.column", "c.value").agg(F.count(F.lit(1)).alias("n"))
    best = {c: F.min(F.when(F.col("column") == c, F.struct(-F.col("n"), "value")))["value"] for c in columns}
    return counted.groupBy(*keys).agg(*(value.cast(rows.schema[c].dataType).alias(c) for c, value in best.items()))


def fill_sheet_gaps(rows: DataFrame) -> DataFrame:
    """Typed rows with missing values filled in where other values tell them.

    Year, genre and publisher come from the title's other rows: the commonest value, ties
    to the smallest. A missing region is what the stated total leaves for it, unless that is
    negative, and a missing total is the sum of the regions. ``filled`` names the columns
    filled in. Filled values are never used to fill others; what can't be told stays NULL.
    ``rows`` is read twice, so pass a stored table.
    """
    commonest = commonest_values(rows, ["name"], FILLED_FROM_TITLE).withColumnsRenamed({c: f"{c}_of_title" for c in FILLED_FROM_TITLE})
    found = {c: F.col(f"{c}_of_title") for c in FILLED_FROM_TITLE}
    for region in REGION_COLUMNS:
        left = F.col("reported_sales") - sum(F.col(c) for c in REGION_COLUMNS if c != region)
        found[region] = F.when(left >= 0, left.try_cast("decimal(18,2)"))
    found["reported_sales"] = sum(F.col(c) for c in REGION_COLUMNS).try_cast("decimal(18,2)")
    filled = F.array_compact(F.array(*(F.when(F.col(c).isNull() & value.isNotNull(), F.lit(c)) for c, value in found.items())))
    columns = [F.coalesce(c, found[c]).alias(c) if c in found else F.col(c) for c in TYPED_COLUMNS]
    return rows.join(commonest, "name", "left").select(*columns, filled.alias("filled"))


def unknown_platforms(raw: DataFrame, platforms: DataFrame) -> DataFrame:
    """Sheet platform codes missing from the lookup, with how many rows use them."""
    used = raw.where(F.col("platform").isNotNull()).groupBy("platform").agg(F.count(F.lit(1)).alias("rows"))
    return used.join(platforms.select("platform"), "platform", "left_anti")


def releases_outside_platform_life(typed: DataFrame, platforms: DataFrame) -> DataFrame:
    """Rows dated before their platform's launch year or after its last year on sale."""
    life = platforms.select("platform", "launch_year", "end_year")
    yr = F.year("year")
    outside = (yr < F.col("launch_year")) | (F.col("end_year").isNotNull() & (yr > F.col("end_year")))
    return (
        typed.where(F.col("year").isNotNull())
        .join(life, "platform")
        .where(outside)
        .select("source_rank", "name", "platform", "year", "launch_year", "end_year")
    )


def with_bad_columns(raw: DataFrame) -> DataFrame:
    """The raw rows with ``bad_columns``: names of cells failing their parse rule, in sheet order."""
    flags = F.array(*[F.when(bad_cell(c), F.lit(c)) for c in PARSED_CELLS])
    return raw.withColumn("bad_columns", F.filter(flags, lambda x: x.isNotNull()))


def quarantine_bad_rows(raw: DataFrame) -> DataFrame:
    """Sheet rows with at least one unreadable cell, and which cells those are."""
    return with_bad_columns(raw).where(F.size("bad_columns") > 0)


def split_bad_rows(raw: DataFrame, quarantine_path: str, typed_path: str, mode: str = "overwrite") -> None:
    """Write unreadable rows to a quarantine table and the other rows on as typed rows.

    Both outputs are derived from one flagged scan; each write is its own job.
    """
    flagged = with_bad_columns(raw)
    flagged.where(F.size("bad_columns") > 0).write.mode(mode).parquet(quarantine_path)
    good = flagged.where(F.size("bad_columns") == 0).select(*SHEET_COLUMNS)
    typed_sales(good).write.mode(mode).parquet(typed_path)


# ---------------------------------------------------------------- SQL statements of the results

_TYPED = "WITH " + TYPED_SALES_CTE + "\n"
_DEC = r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\s*$'"
_INT = r"'^\s*([+-]?[0-9]+)\s*$'"
_YEAR = r"'^\s*([0-9]{4})\s*$'"


def _bad_sql(c: str) -> str:
    if c == "rank":
        return f"({c} IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract({c}, {_INT}, 1), '') AS INTEGER) IS NULL)"
    if c == "year":
        return f"({c} IS NOT NULL AND NULLIF(regexp_extract({c}, {_YEAR}, 1), '') IS NULL)"
    if c in _MEASURE_CELLS:
        return (
            f"({c} IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract({c}, {_DEC}, 1), '') AS DECIMAL(18,2)) IS NULL)"
        )
    return "FALSE"


TOTAL_MISMATCHES_SQL = (
    _TYPED
    + """SELECT source_rank, name, platform, year, reported_sales,
       CAST(na_sales + eu_sales + jp_sales + other_sales AS DECIMAL(38,2)) AS recomputed_sales,
       CAST(reported_sales - (na_sales + eu_sales + jp_sales + other_sales) AS DECIMAL(38,2)) AS difference
FROM typed
WHERE reported_sales IS DISTINCT FROM CAST(na_sales + eu_sales + jp_sales + other_sales AS DECIMAL(38,2))"""
)
MULTI_YEAR_TITLES_SQL = (
    _TYPED
    + "SELECT name, count(DISTINCT year) AS years FROM typed WHERE name IS NOT NULL "
    "GROUP BY name HAVING count(DISTINCT year) >= 2"
)
NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
    f"count(*) FILTER (WHERE {_bad_sql(c)}) AS bad_values FROM game_sales"
    for c in SHEET_COLUMNS
)
_ALL_RAW = ", ".join(SHEET_COLUMNS)
DUPLICATE_ROWS_SQL = f"SELECT {_ALL_RAW}, count(*) AS copies FROM game_sales GROUP BY ALL HAVING count(*) >= 2"
CONFLICTING_RELEASES_SQL = (
    _TYPED
    + f"SELECT name, platform, year, count(*) AS variants FROM (SELECT DISTINCT {', '.join(TYPED_COLUMNS)} FROM typed "
    "WHERE name IS NOT NULL AND platform IS NOT NULL AND year IS NOT NULL) d "
    "GROUP BY name, platform, year HAVING count(*) >= 2"
)
STATED_RANK_PROBLEMS_SQL = (
    _TYPED
    + f"SELECT source_rank, count(*) AS rows FROM (SELECT DISTINCT {', '.join(TYPED_COLUMNS)} FROM typed "
    "WHERE source_rank IS NOT NULL) d GROUP BY source_rank HAVING count(*) >= 2"
)
SPELLING_VARIANTS_SQL = (
    "WITH cells AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM game_sales WHERE {c} IS NOT NULL" for c in SPELLED_COLUMNS)
    + r"""), folded AS (SELECT column_name, value, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS folded FROM cells)
SELECT column_name, folded, list_sort(list(DISTINCT value)) AS spellings, count(*) AS rows
FROM folded GROUP BY column_name, folded HAVING count(DISTINCT value) >= 2"""
)
_TRIMMED_SQL = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _repaired_sql(c: str) -> str:
    if c in SPELLED_COLUMNS:
        text = _TRIMMED_SQL.format(c=c)
        marks = "'', 'n/a', 'unknown'" if c == "publisher" else "'', 'n/a'"
        return f"CASE WHEN lower({text}) NOT IN ({marks}) THEN {text} END AS {c}"
    return rf"regexp_replace({c}, ',([0-9]{{1,2}}\s*)$', '.\1') AS {c}" if c in _MEASURE_CELLS else c


CLEAN_SALES_SHEET_SQL = (
    f"WITH repaired AS (SELECT {', '.join(map(_repaired_sql, SHEET_COLUMNS))} FROM game_sales),\n"
    + TYPED_SALES_CTE.replace("FROM game_sales", "FROM repaired")
    + "".join(
        f",\n{c}s AS (SELECT lower({c}) AS folded, {c} AS spelling FROM typed WHERE {c} IS NOT NULL GROUP BY {c} "
        f"QUALIFY row_number() OVER (PARTITION BY lower({c}) ORDER BY count(*) DESC, {c} DESC) = 1)"
        for c in SPELLED_COLUMNS
    )
    + f"\nSELECT DISTINCT {', '.join(f'{c}s.spelling AS {c}' if c in SPELLED_COLUMNS else c for c in TYPED_COLUMNS)} FROM typed"
    + "".join(f" LEFT JOIN {c}s ON lower(typed.{c}) = {c}s.folded" for c in SPELLED_COLUMNS)
)
_REGION_SUM_SQL = " + ".join(REGION_COLUMNS)
_FOUND_SQL = (
    {c: f"{c}s.value" for c in FILLED_FROM_TITLE}
    | {
        r: f"CASE WHEN reported_sales >= {(others := ' + '.join(c for c in REGION_COLUMNS if c != r))} "
        f"THEN TRY_CAST(reported_sales - ({others}) AS DECIMAL(18,2)) END"
        for r in REGION_COLUMNS
    }
    | {"reported_sales": f"TRY_CAST({_REGION_SUM_SQL} AS DECIMAL(18,2))"}
)
FILL_SHEET_GAPS_SQL = (
    f"WITH clean AS ({CLEAN_SALES_SHEET_SQL})"
    + "".join(
        f",\n{c}s AS (SELECT name, {c} AS value FROM clean WHERE name IS NOT NULL AND {c} IS NOT NULL GROUP BY name, {c} "
        f"QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, {c}) = 1)"
        for c in FILLED_FROM_TITLE
    )
    + "\nSELECT "
    + ", ".join(f"COALESCE(clean.{c}, {_FOUND_SQL[c]}) AS {c}" if c in _FOUND_SQL else f"clean.{c}" for c in TYPED_COLUMNS)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN clean.{c} IS NULL AND {found} IS NOT NULL THEN '{c}' END" for c, found in _FOUND_SQL.items())
    + "], lambda x: x IS NOT NULL) AS filled FROM clean"
    + "".join(f" LEFT JOIN {c}s ON clean.name = {c}s.name" for c in FILLED_FROM_TITLE)
)
UNKNOWN_PLATFORMS_SQL = (
    "SELECT platform, count(*) AS rows FROM game_sales WHERE platform IS NOT NULL "
    "AND platform NOT IN (SELECT platform FROM platform_info WHERE platform IS NOT NULL) GROUP BY platform"
)
RELEASES_OUTSIDE_PLATFORM_LIFE_SQL = (
    _TYPED
    + """SELECT t.source_rank, t.name, t.platform, t.year, p.launch_year, p.end_year
FROM typed t JOIN platform_info p ON t.platform = p.platform
WHERE t.year IS NOT NULL AND (year(t.year) < p.launch_year OR (p.end_year IS NOT NULL AND year(t.year) > p.end_year))"""
)
QUARANTINE_BAD_ROWS_SQL = (
    f"SELECT {_ALL_RAW}, bad_columns FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {_bad_sql(c)} THEN '{c}' END" for c in PARSED_CELLS)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM game_sales) WHERE len(bad_columns) > 0"
)


def rank_movement(ranked: DataFrame) -> DataFrame:
    """Rows whose recomputed rank differs from the rank the sheet states.

    ``ranked`` holds typed rows with ``global_sales`` and ``rank`` (``global_rank``).

    ``shift`` is stated minus recomputed: positive when recomputing the total
    moved the row up. Rows without a readable stated rank are not listed.
    """
    return (
        ranked.where(F.col("source_rank").isNotNull() & (F.col("source_rank") != F.col("rank")))
        .select(
            "source_rank",
            "rank",
            (F.col("source_rank").cast("long") - F.col("rank")).alias("shift"),
            "name",
            "platform",
            "year",
            "reported_sales",
            "global_sales",
        )
    )


RANK_MOVEMENT_SQL = (
    _TYPED
    + """, ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY global_sales DESC NULLS LAST, source_rank ASC NULLS LAST,
    name ASC NULLS LAST, platform ASC NULLS LAST, year ASC NULLS LAST, genre ASC NULLS LAST, publisher ASC NULLS LAST,
    na_sales ASC NULLS LAST, eu_sales ASC NULLS LAST, jp_sales ASC NULLS LAST, other_sales ASC NULLS LAST,
    reported_sales ASC NULLS LAST) AS BIGINT) AS rank
  FROM (SELECT *, CAST(na_sales + eu_sales + jp_sales + other_sales AS DECIMAL(38,2)) AS global_sales FROM typed))
SELECT source_rank, rank, CAST(source_rank AS BIGINT) - rank AS shift, name, platform, year, reported_sales, global_sales
FROM ranked WHERE source_rank IS NOT NULL AND source_rank <> rank"""
)
