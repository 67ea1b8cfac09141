"""Runnable jobs: each takes a session and the folder holding the sales tables.

A job reads ``game_sales``, ``sales_reports`` and ``platform_info`` (Parquet)
from ``folder`` and returns the DataFrame of one report; jobs that store a
table write it under the session's shared checkpoint folder and return the
stored rows. Parameters default to values that exist in the shipped tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans import analytics, feed, ingest, matching, models, network, quality, reports, sheet, steps
from salescope.operators.ranking import global_rank as global_rank_rows
from salescope.sources.csv import read_csv, write_csv
from salescope.sources.storage import scratch_path, stored
from salescope.sources.tables import SHEET_SCHEMA, read_platforms, read_reports, read_sheet, table_path

DEFAULT_PLATFORM = "PQ4"
DEFAULT_PUBLISHER = "Kestrel Interactive"
DEFAULT_GENRE = "Action"


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.typed_sales(read_sheet(spark, folder))


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return feed.current_reports(read_reports(spark, folder))


# ---------------------------------------------------------------- pipeline


def typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(spark, folder)


def enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.enriched_sales(_typed(spark, folder))


def export_enriched_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the enriched rows as headed CSV and return the export read back as text."""
    path = scratch_path(spark, "enriched-csv")
    ingest.export_enriched_csv(sheet.enriched_sales(_typed(spark, folder)), path)
    return ingest.read_export(spark, path)


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.complete_rows(_typed(spark, folder))


def dimension_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Store the four dimension-total tables as one table and return its rows."""
    path = scratch_path(spark, "dimension-totals")
    analytics.all_dimension_totals(_typed(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the sheet into a quarantine table and typed good rows; return the quarantine."""
    root = scratch_path(spark, "quarantine")
    quality.split_bad_rows(read_sheet(spark, folder), f"{root}/bad_rows", f"{root}/typed_rows")
    return spark.read.parquet(f"{root}/bad_rows")


# ---------------------------------------------------------------- standard reports


def top_by_source_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_by_source_rank(_typed(spark, folder))


def top_in_genre(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_in_genre(_typed(spark, folder), DEFAULT_GENRE)


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_titles(_typed(spark, folder))


def genre_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_totals(_typed(spark, folder))


def top_platforms(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_platforms(_typed(spark, folder))


def top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_publishers(_typed(spark, folder))


def top_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_ranked(_typed(spark, folder))


def top_ranked_since(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_ranked_since(_typed(spark, folder), 2010)


def top_on_platform(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_on_platform(_typed(spark, folder), DEFAULT_PLATFORM)


def top_titles_of_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_titles_of_year(_typed(spark, folder), 2001)


def top_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_genre_year(_typed(spark, folder), 2010, DEFAULT_GENRE)


def top_region_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_region_year(_typed(spark, folder), 2012, "eu_sales")


def publisher_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publisher_trend(_typed(spark, folder), DEFAULT_PUBLISHER)


def title_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_lookup(_typed(spark, folder))


def titles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.titles_per_year(_typed(spark, folder))


def top_platform_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_platform_shares(_typed(spark, folder))


def top_publisher_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_publisher_shares(_typed(spark, folder))


def top_on_platform_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_on_platform_shares(_typed(spark, folder), DEFAULT_PLATFORM)


def top_titles_of_year_shares(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_titles_of_year_shares(_typed(spark, folder), 2001)


def platform_colours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_colours(_typed(spark, folder), read_platforms(spark, folder))


# ---------------------------------------------------------------- quality


def total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.total_mismatches(_typed(spark, folder))


def multi_year_titles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_year_titles(_typed(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(read_sheet(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(read_sheet(spark, folder))


def conflicting_releases(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_releases(_typed(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.spelling_variants(read_sheet(spark, folder))


def clean_sales_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Store a repaired copy of the sheet as a table of its own and return its rows."""
    return stored(quality.clean_sales_sheet(read_sheet(spark, folder)), "clean-sheet")


def fill_sheet_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Store the repaired sheet with its gaps filled as a table of its own and return its rows."""
    return stored(quality.fill_sheet_gaps(clean_sales_sheet(spark, folder)), "filled-sheet")


def unknown_platforms(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_platforms(read_sheet(spark, folder), read_platforms(spark, folder))


def releases_outside_platform_life(spark: SparkSession, folder: str) -> DataFrame:
    return quality.releases_outside_platform_life(_typed(spark, folder), read_platforms(spark, folder))


def stated_rank_problems(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stated_rank_problems(_typed(spark, folder))


# ---------------------------------------------------------------- analytics


def regional_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.regional_totals(_typed(spark, folder))


def top_titles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_titles_per_genre(_typed(spark, folder))


def top_titles_per_platform(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_titles_per_platform(_typed(spark, folder))


def top_titles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_titles_per_year(_typed(spark, folder))


def region_leaders_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_leaders_by_year(_typed(spark, folder))


def publisher_genre_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.publisher_genre_totals(_typed(spark, folder))


def platform_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.platform_year_totals(_typed(spark, folder))


def platform_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.platform_lifecycle(_typed(spark, folder))


def region_mix_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_mix_by_platform(_typed(spark, folder))


def genre_region_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.genre_region_mix(_typed(spark, folder))


def publisher_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.publisher_yoy_growth(_typed(spark, folder))


def cumulative_publisher_sales(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_publisher_sales(_typed(spark, folder))


def title_release_span(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.title_release_span(_typed(spark, folder))


def multi_platform_titles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.multi_platform_titles(_typed(spark, folder))


def platform_exclusives(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.platform_exclusives(_typed(spark, folder))


def genre_publisher_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.genre_publisher_concentration(_typed(spark, folder))


def publisher_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.publisher_rank_by_year(_typed(spark, folder))


def maker_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.maker_totals(_typed(spark, folder), read_platforms(spark, folder))


def kind_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.kind_totals_by_year(_typed(spark, folder), read_platforms(spark, folder))


def yearly_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.yearly_region_totals(_typed(spark, folder))


def publisher_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.publisher_share_by_year(_typed(spark, folder))


def approx_titles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_titles_per_year(_typed(spark, folder))


def approx_distinct_titles_per_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_titles_per_publisher(_typed(spark, folder))


def approx_sales_quantiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_sales_quantiles_by_genre(_typed(spark, folder))


def sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_outliers(_typed(spark, folder))


# ---------------------------------------------------------------- weekly feed


def dedupe_reports(spark: SparkSession, folder: str) -> DataFrame:
    return feed.dedupe_reports(read_reports(spark, folder))


def current_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Add the whole feed to a new current-report table and return its rows."""
    root = scratch_path(spark, "current-reports")
    feed.add_reports(read_reports(spark, folder), f"{root}/current", f"{root}/unrecognised")
    return feed.read_current_reports(spark, f"{root}/current")


def enriched_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the current reports with genre, publisher, year and platform maker and return the rows."""
    current = stored(_current(spark, folder), "current-reports")
    return stored(matching.enriched_reports(current, clean_sales_sheet(spark, folder), read_platforms(spark, folder)), "enriched-reports")


def weekly_platform_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.weekly_platform_region_totals(_current(spark, folder))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_reports(read_reports(spark, folder))


def superseded_reports(spark: SparkSession, folder: str) -> DataFrame:
    return feed.superseded_reports(read_reports(spark, folder))


def reports_as_of(spark: SparkSession, folder: str) -> DataFrame:
    reports_feed = read_reports(spark, folder)
    last_year = reports_feed.agg(F.max(feed.next_new_year("reported_at"))).first()[0]
    return feed.reports_as_of(stored(feed.report_history(reports_feed), "report-history"), last_year)


def release_totals_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    return feed.release_totals_from_reports(_current(spark, folder))


def reports_vs_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return feed.reports_vs_sheet(_current(spark, folder), _typed(spark, folder))


def unmatched_reports(spark: SparkSession, folder: str) -> DataFrame:
    return feed.unmatched_reports(_current(spark, folder), _typed(spark, folder))


def first_week_sales(spark: SparkSession, folder: str) -> DataFrame:
    return feed.first_week_sales(_current(spark, folder))


def release_sales_curve(spark: SparkSession, folder: str) -> DataFrame:
    return feed.release_sales_curve(_current(spark, folder))


def release_sales_curve_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return feed.release_sales_curve_by_genre(release_sales_curve(spark, folder), _typed(spark, folder))


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return feed.reporting_completeness(read_reports(spark, folder))


def series_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.series_totals(_typed(spark, folder))


def weekly_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return feed.weekly_units_forecast(weekly_platform_region_totals(spark, folder))


def weekly_units_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return feed.weekly_units_forecast_accuracy(weekly_platform_region_totals(spark, folder))


def lifetime_units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return feed.lifetime_units_forecast(_current(spark, folder))


def report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return feed.report_gaps(_current(spark, folder))


# ---------------------------------------------------------------- relations and models


def publisher_components(spark: SparkSession, folder: str) -> DataFrame:
    return network.publisher_components(_typed(spark, folder))


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return network.near_duplicate_titles(_typed(spark, folder))


def predict_release_sales(spark: SparkSession, folder: str) -> DataFrame:
    return models.predict_release_sales(_typed(spark, folder))


def genre_from_title(spark: SparkSession, folder: str) -> DataFrame:
    """Genres of the shop's listings from the words of their titles."""
    return models.genre_from_title(spark.read.parquet(table_path(folder, "store_listings")))


def genre_from_title_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return models.genre_from_title_accuracy(spark.read.parquet(table_path(folder, "store_listings")))


def publisher_region_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.publisher_region_clusters(_typed(spark, folder))


# ---------------------------------------------------------------- single steps over the whole sheet


def _unique(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw sheet as headed CSV (replacing the folder) and read it back as text."""
    path = scratch_path(spark, "sheet-csv")
    write_csv(read_sheet(spark, folder), path)
    return read_csv(spark, path, schema=SHEET_SCHEMA)


def temp_view_sql(spark: SparkSession, folder: str) -> DataFrame:
    return steps.sql_over_view(spark, read_sheet(spark, folder), _unique("sheet_view"))


def ctas_parquet(spark: SparkSession, folder: str) -> DataFrame:
    return steps.stored_table(_typed(spark, folder), _unique("typed_sales"), scratch_path(spark, "typed-table"))


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    name = _unique("raw_sales")
    steps.stored_table(read_sheet(spark, folder), name, scratch_path(spark, "raw-table"))
    return steps.table_by_name(spark, name)


def project(spark: SparkSession, folder: str) -> DataFrame:
    return steps.project(_typed(spark, folder))


def rename(spark: SparkSession, folder: str) -> DataFrame:
    return steps.rename(_typed(spark, folder))


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    return steps.derive_column(_typed(spark, folder))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_equals(_typed(spark, folder), DEFAULT_PLATFORM)


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_contains(_typed(spark, folder), DEFAULT_GENRE)


def filter_since_year(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_since_year(_typed(spark, folder), 2010)


def filter_in_year(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_in_year(_typed(spark, folder), 2012)


def filter_date_text(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_date_text(_typed(spark, folder), "2001")


def filter_and(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_and(_typed(spark, folder), 2010, DEFAULT_GENRE)


def filter_after_agg(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_after_agg(_typed(spark, folder), DEFAULT_PUBLISHER)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return sheet.typed_sales(read_sheet(spark, folder), drop_incomplete=True)


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    return steps.cast_int(read_sheet(spark, folder))


def cast_year_date(spark: SparkSession, folder: str) -> DataFrame:
    return steps.cast_year_date(read_sheet(spark, folder))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    return steps.cast_measures(read_sheet(spark, folder))


def format_year(spark: SparkSession, folder: str) -> DataFrame:
    return steps.year_text(_typed(spark, folder))


def row_total(spark: SparkSession, folder: str) -> DataFrame:
    return steps.with_row_total(_typed(spark, folder))


def group_total(spark: SparkSession, folder: str) -> DataFrame:
    return steps.group_totals_by(_typed(spark, folder), "publisher")


def sum_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return steps.sum_by_key(_typed(spark, folder), "name", "eu_sales")


def sum_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    return steps.sum_by_keys(_typed(spark, folder), ["year", "publisher"], "global_sales")


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return steps.count_distinct(_typed(spark, folder), "year", "name")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return steps.distinct_rows(_typed(spark, folder), ["name", "year"])


def attach_title_total(spark: SparkSession, folder: str) -> DataFrame:
    return steps.attach_one_total(_typed(spark, folder), "name", "game_total_sales")


def attach_publisher_total(spark: SparkSession, folder: str) -> DataFrame:
    return steps.attach_one_total(_typed(spark, folder), "publisher", "publisher_total_sales")


def attach_platform_total(spark: SparkSession, folder: str) -> DataFrame:
    return steps.attach_one_total(_typed(spark, folder), "platform", "platform_total_sales")


def attach_genre_total(spark: SparkSession, folder: str) -> DataFrame:
    return steps.attach_one_total(_typed(spark, folder), "genre", "genre_total_sales")


def global_rank(spark: SparkSession, folder: str) -> DataFrame:
    return steps.ranked_rows(_typed(spark, folder))


def sort_desc(spark: SparkSession, folder: str) -> DataFrame:
    return steps.sort_desc(_typed(spark, folder))


def bottom_k(spark: SparkSession, folder: str) -> DataFrame:
    return steps.bottom_k(_typed(spark, folder))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    return steps.top_k_rows(_typed(spark, folder))


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return steps.genre_shares(_typed(spark, folder))


def map_labels(spark: SparkSession, folder: str) -> DataFrame:
    return steps.platform_colour_labels(_typed(spark, folder), read_platforms(spark, folder))


# ---------------------------------------------------------------- further reports


def rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    typed = _typed(spark, folder)
    ranked = global_rank_rows(sheet.with_global_sales(typed), sheet.RANK_ORDER, "rank")
    return quality.rank_movement(ranked)


def new_titles_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_titles_per_year(_typed(spark, folder))
