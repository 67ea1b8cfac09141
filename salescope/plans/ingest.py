"""The batch job from raw CSV to exported reports.

``load_raw_sales`` reads the headed sheet as text and stores it once as a
Parquet table; ``export_enriched_csv`` writes the enriched rows as headed CSV;
``run_sales_report`` chains loading, typing, enrichment, export and the fifteen
standard reports. The typed rows and the enriched table are stored once, and every
report reads one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans import reports, sheet
from salescope.sources.catalog import create_table_if_absent, read_table, register_view, replace_table
from salescope.sources.csv import read_csv, write_csv
from salescope.sources.storage import stored
from salescope.sources.tables import SHEET_COLUMNS, SHEET_SCHEMA


def load_raw_sales(
    spark: SparkSession,
    csv_path: str,
    table: str,
    view: str | None = None,
    path: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Store the sheet at ``csv_path`` as Parquet table ``table`` unless it exists.

    The CSV is read with a declared all-text schema (header row skipped), named
    as a session view, copied with ``CREATE TABLE IF NOT EXISTS ... AS SELECT``
    and read back by name. A rerun against an existing table leaves it as it
    is, even when the CSV changed. ``multi_line`` is as in ``read_csv``.
    """
    raw = read_csv(spark, csv_path, schema=SHEET_SCHEMA, multi_line=multi_line)
    name = view or f"{table.replace('.', '_')}_source"
    register_view(raw, name)
    create_table_if_absent(spark, name, table, path)
    return read_table(spark, table)


def edition_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct sheet rows with a different number of copies in two editions.

    Returns the eleven sheet columns, ``old_copies`` and ``new_copies``. Missing values are
    equal to each other. Each edition is read once and counted in one aggregate, so a row that is
    repeated very often is summed up before it is shuffled.
    """
    sides = old.select(*SHEET_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select(*SHEET_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    copies = sides.groupBy(*SHEET_COLUMNS).agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
    return copies.where("old_copies <> new_copies")


def reload_sheet(spark: SparkSession, csv_path: str, table: str, path: str, multi_line: bool = True) -> DataFrame:
    """Replace the rows of the stored ``table`` by the edition at ``csv_path``; the rows that changed.

    ``load_raw_sales`` leaves an existing table alone, so a new delivery of the sheet comes in here.
    The new edition is written to the new folder ``path``, then the table is pointed there. The result
    is as in ``edition_changes``; an edition without changes gives no rows.
    """
    before = replace_table(read_csv(spark, csv_path, schema=SHEET_SCHEMA, multi_line=multi_line), table, path)
    return edition_changes(spark.read.schema(SHEET_SCHEMA).parquet(before), read_table(spark, table))


def csv_text(enriched: DataFrame) -> DataFrame:
    """The enriched columns rendered as the export's text (dates as yyyy-MM-dd, plain decimals)."""
    return enriched.select(*[F.col(c).cast("string").alias(c) for c in sheet.ENRICHED_COLUMNS])


def export_enriched_csv(enriched: DataFrame, path: str) -> None:
    """Replace ``path`` with the enriched rows as headed CSV, in the fifteen-column order."""
    write_csv(csv_text(enriched), path, mode="overwrite")


def standard_reports(typed: DataFrame, enriched: DataFrame) -> dict[str, DataFrame]:
    """The fifteen standard questions with their customary parameters.

    Reports that need the rank read it from ``enriched``; the rest read typed rows.
    """
    top_since = (
        enriched.where(F.col("year") >= F.lit("2010-01-01").cast("date"))
        .orderBy("rank")
        .limit(10)
        .select("rank", "name", "platform", "global_sales", "year")
    )
    return {
        "top_by_source_rank": reports.top_by_source_rank(typed),
        "top_in_genre": reports.top_in_genre(typed, "Action"),
        "top_titles": reports.top_titles(typed),
        "genre_totals": reports.genre_totals(typed),
        "top_platforms": reports.top_platforms(typed),
        "top_publishers": reports.top_publishers(typed),
        "top_ranked": enriched.where(F.col("rank") <= 10).select("rank", "name", "platform", "global_sales", "year"),
        "top_ranked_since": top_since,
        "top_on_platform": reports.top_on_platform(typed, "PS4"),
        "top_titles_of_year": reports.top_titles_of_year(typed, 2001),
        "top_genre_year": reports.top_genre_year(typed, 2010, "Action"),
        "top_region_year": reports.top_region_year(typed, 2012, "eu_sales"),
        "publisher_trend": reports.publisher_trend(typed, "Activision"),
        "title_lookup": reports.title_lookup(typed),
        "titles_per_year": reports.titles_per_year(typed),
    }


def run_sales_report(
    spark: SparkSession,
    csv_path: str,
    table: str,
    out_root: str,
    table_path: str | None = None,
    report_overrides: dict[str, dict] | None = None,
) -> DataFrame:
    """Run the whole job and return one row per output: ``(output, path, rows)``.

    Steps: load the sheet (``load_raw_sales``), type it, enrich it and store the
    enriched rows once as Parquet under ``out_root/enriched``, export them as
    CSV to ``out_root/export``, then write each standard report as Parquet
    under ``out_root/reports/<name>``. ``report_overrides`` maps a report name
    to keyword parameters for it (e.g. another platform code).
    """
    raw = load_raw_sales(spark, csv_path, table, path=table_path)
    typed = stored(sheet.typed_sales(raw), "typed-sales")
    enriched_path = f"{out_root}/enriched"
    sheet.enriched_sales(typed).write.mode("overwrite").parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)
    export_enriched_csv(enriched, f"{out_root}/export")
    answers = standard_reports(typed, enriched)
    for name, params in (report_overrides or {}).items():
        answers[name] = getattr(reports, name)(typed, **params)
    summary = [("enriched", enriched_path, enriched.count())]
    for name, df in answers.items():
        path = f"{out_root}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        summary.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(summary, "output string, path string, rows long")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported CSV folder read back with every column as text.

    Read in multi-line mode so a quoted field holding a line break stays one
    value; each part file is then read by one task, which is bounded by the
    size one write task produced.
    """
    return read_csv(spark, path)


# The export read back as text: every enriched column rendered as the CSV holds it.
EXPORT_ENRICHED_CSV_SQL = (
    "WITH "
    + sheet.ENRICHED_SALES_CTE
    + "\nSELECT "
    + ", ".join(
        f"strftime(year, '%Y-%m-%d') AS {c}" if c == "year" else f"CAST({c} AS VARCHAR) AS {c}"
        for c in sheet.ENRICHED_COLUMNS
    )
    + " FROM enriched"
)
