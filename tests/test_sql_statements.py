"""Every query with a SQL statement of its result agrees with DuckDB on the odd tables.

The odd tables carry NULLs, repeated rows, repeated keys and an arrival order
that is not the id order.
"""

from __future__ import annotations

import pytest

from helpers import duck, duck_rows, rows_of
from salescope import jobs
from salescope.plans import analytics, feed, ingest, matching, network, quality, reports, sheet, steps

CASES = {
    "typed_sales": (jobs.typed_sales, sheet.TYPED_SALES_SQL),
    "enriched_sales": (jobs.enriched_sales, sheet.ENRICHED_SALES_SQL),
    "export_enriched_csv": (jobs.export_enriched_csv, ingest.EXPORT_ENRICHED_CSV_SQL),
    "complete_rows": (jobs.complete_rows, sheet.COMPLETE_ROWS_SQL),
    "quarantine_bad_rows": (jobs.quarantine_bad_rows, quality.QUARANTINE_BAD_ROWS_SQL),
    "regional_totals": (jobs.regional_totals, analytics.REGIONAL_TOTALS_SQL),
    "dimension_totals": (jobs.dimension_totals, analytics.DIMENSION_TOTALS_SQL),
    "top_by_source_rank": (jobs.top_by_source_rank, reports.TOP_BY_SOURCE_RANK_SQL),
    "top_in_genre": (jobs.top_in_genre, reports.TOP_IN_GENRE_SQL),
    "top_titles": (jobs.top_titles, reports.TOP_TITLES_SQL),
    "genre_totals": (jobs.genre_totals, reports.GENRE_TOTALS_SQL),
    "top_platforms": (jobs.top_platforms, reports.TOP_PLATFORMS_SQL),
    "top_publishers": (jobs.top_publishers, reports.TOP_PUBLISHERS_SQL),
    "top_ranked": (jobs.top_ranked, reports.TOP_RANKED_SQL),
    "top_ranked_since": (jobs.top_ranked_since, reports.TOP_RANKED_SINCE_2010_SQL),
    "top_on_platform": (jobs.top_on_platform, reports.TOP_ON_PQ4_SQL),
    "top_titles_of_year": (jobs.top_titles_of_year, reports.TOP_TITLES_OF_2001_SQL),
    "top_genre_year": (jobs.top_genre_year, reports.TOP_ACTION_TITLES_OF_2010_SQL),
    "top_region_year": (jobs.top_region_year, reports.TOP_EU_TITLES_OF_2012_SQL),
    "publisher_trend": (jobs.publisher_trend, reports.KESTREL_TREND_SQL),
    "title_lookup": (jobs.title_lookup, reports.MOST_RELEASED_TITLE_ROWS_SQL),
    "titles_per_year": (jobs.titles_per_year, reports.TITLES_PER_YEAR_SQL),
    "top_platform_shares": (jobs.top_platform_shares, reports.TOP_PLATFORM_SHARES_SQL),
    "top_publisher_shares": (jobs.top_publisher_shares, reports.TOP_PUBLISHER_SHARES_SQL),
    "top_on_platform_shares": (jobs.top_on_platform_shares, reports.TOP_ON_PQ4_SHARES_SQL),
    "top_titles_of_year_shares": (jobs.top_titles_of_year_shares, reports.TOP_TITLES_OF_2001_SHARES_SQL),
    "platform_colours": (jobs.platform_colours, reports.PLATFORM_COLOURS_SQL),
    "total_mismatches": (jobs.total_mismatches, quality.TOTAL_MISMATCHES_SQL),
    "multi_year_titles": (jobs.multi_year_titles, quality.MULTI_YEAR_TITLES_SQL),
    "null_profile": (jobs.null_profile, quality.NULL_PROFILE_SQL),
    "duplicate_rows": (jobs.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    "conflicting_releases": (jobs.conflicting_releases, quality.CONFLICTING_RELEASES_SQL),
    "spelling_variants": (jobs.spelling_variants, quality.SPELLING_VARIANTS_SQL),
    "unknown_platforms": (jobs.unknown_platforms, quality.UNKNOWN_PLATFORMS_SQL),
    "releases_outside_platform_life": (jobs.releases_outside_platform_life, quality.RELEASES_OUTSIDE_PLATFORM_LIFE_SQL),
    "stated_rank_problems": (jobs.stated_rank_problems, quality.STATED_RANK_PROBLEMS_SQL),
    "top_titles_per_genre": (jobs.top_titles_per_genre, analytics.TOP_TITLES_PER_GENRE_SQL),
    "top_titles_per_platform": (jobs.top_titles_per_platform, analytics.TOP_TITLES_PER_PLATFORM_SQL),
    "top_titles_per_year": (jobs.top_titles_per_year, analytics.TOP_TITLES_PER_YEAR_SQL),
    "region_leaders_by_year": (jobs.region_leaders_by_year, analytics.REGION_LEADERS_BY_YEAR_SQL),
    "publisher_genre_totals": (jobs.publisher_genre_totals, analytics.PUBLISHER_GENRE_TOTALS_SQL),
    "platform_year_totals": (jobs.platform_year_totals, analytics.PLATFORM_YEAR_TOTALS_SQL),
    "platform_lifecycle": (jobs.platform_lifecycle, analytics.PLATFORM_LIFECYCLE_SQL),
    "region_mix_by_platform": (jobs.region_mix_by_platform, analytics.REGION_MIX_BY_PLATFORM_SQL),
    "genre_region_mix": (jobs.genre_region_mix, analytics.GENRE_REGION_MIX_SQL),
    "publisher_yoy_growth": (jobs.publisher_yoy_growth, analytics.PUBLISHER_YOY_GROWTH_SQL),
    "cumulative_publisher_sales": (jobs.cumulative_publisher_sales, analytics.CUMULATIVE_PUBLISHER_SALES_SQL),
    "title_release_span": (jobs.title_release_span, analytics.TITLE_RELEASE_SPAN_SQL),
    "multi_platform_titles": (jobs.multi_platform_titles, analytics.MULTI_PLATFORM_TITLES_SQL),
    "platform_exclusives": (jobs.platform_exclusives, analytics.PLATFORM_EXCLUSIVES_SQL),
    "genre_publisher_concentration": (jobs.genre_publisher_concentration, analytics.GENRE_PUBLISHER_CONCENTRATION_SQL),
    "publisher_rank_by_year": (jobs.publisher_rank_by_year, analytics.PUBLISHER_RANK_BY_YEAR_SQL),
    "maker_totals": (jobs.maker_totals, analytics.MAKER_TOTALS_SQL),
    "kind_totals_by_year": (jobs.kind_totals_by_year, analytics.KIND_TOTALS_BY_YEAR_SQL),
    "yearly_region_totals": (jobs.yearly_region_totals, analytics.YEARLY_REGION_TOTALS_SQL),
    "publisher_share_by_year": (jobs.publisher_share_by_year, analytics.PUBLISHER_SHARE_BY_YEAR_SQL),
    "sales_outliers": (jobs.sales_outliers, analytics.SALES_OUTLIERS_SQL),
    "dedupe_reports": (jobs.dedupe_reports, feed.DEDUPE_REPORTS_SQL),
    "current_reports": (jobs.current_reports, feed.CURRENT_REPORTS_SQL),
    "weekly_platform_region_totals": (jobs.weekly_platform_region_totals, feed.WEEKLY_PLATFORM_REGION_TOTALS_SQL),
    "late_reports": (jobs.late_reports, feed.LATE_REPORTS_SQL),
    "reports_as_of": (jobs.reports_as_of, feed.REPORTS_AS_OF_SQL),
    "superseded_reports": (jobs.superseded_reports, feed.SUPERSEDED_REPORTS_SQL),
    "release_totals_from_reports": (jobs.release_totals_from_reports, feed.RELEASE_TOTALS_FROM_REPORTS_SQL),
    "reports_vs_sheet": (jobs.reports_vs_sheet, feed.reports_vs_sheet_sql(sheet.TYPED_SALES_CTE)),
    "unmatched_reports": (jobs.unmatched_reports, feed.unmatched_reports_sql(sheet.TYPED_SALES_CTE)),
    "first_week_sales": (jobs.first_week_sales, feed.FIRST_WEEK_SALES_SQL),
    "release_sales_curve": (jobs.release_sales_curve, feed.RELEASE_SALES_CURVE_SQL),
    "temp_view_sql": (jobs.temp_view_sql, steps.RAW_ROWS_SQL),
    "ctas_parquet": (jobs.ctas_parquet, steps.TYPED_ROWS_SQL),
    "table_scan": (jobs.table_scan, steps.RAW_ROWS_SQL),
    "csv_sink": (jobs.csv_sink, steps.RAW_ROWS_SQL),
    "project": (jobs.project, steps.PROJECT_SQL),
    "rename": (jobs.rename, steps.RENAME_SQL),
    "derive_column": (jobs.derive_column, steps.DERIVE_COLUMN_SQL),
    "filter_equals": (jobs.filter_equals, steps.FILTER_EQUALS_PQ4_SQL),
    "filter_contains": (jobs.filter_contains, steps.FILTER_CONTAINS_ACTION_SQL),
    "filter_since_year": (jobs.filter_since_year, steps.FILTER_SINCE_2010_SQL),
    "filter_in_year": (jobs.filter_in_year, steps.FILTER_IN_2012_SQL),
    "filter_date_text": (jobs.filter_date_text, steps.FILTER_DATE_TEXT_2001_SQL),
    "filter_and": (jobs.filter_and, steps.FILTER_AND_SQL),
    "filter_after_agg": (jobs.filter_after_agg, steps.FILTER_AFTER_AGG_SQL),
    "drop_incomplete": (jobs.drop_incomplete, sheet.COMPLETE_ROWS_SQL),
    "cast_int": (jobs.cast_int, steps.CAST_INT_SQL),
    "cast_year_date": (jobs.cast_year_date, steps.CAST_YEAR_DATE_SQL),
    "cast_measures": (jobs.cast_measures, steps.CAST_MEASURES_SQL),
    "format_year": (jobs.format_year, steps.FORMAT_YEAR_SQL),
    "row_total": (jobs.row_total, steps.ROW_TOTAL_SQL),
    "group_total": (jobs.group_total, steps.GROUP_TOTAL_SQL),
    "sum_by_key": (jobs.sum_by_key, steps.SUM_BY_KEY_SQL),
    "sum_by_keys": (jobs.sum_by_keys, steps.SUM_BY_KEYS_SQL),
    "count_distinct": (jobs.count_distinct, steps.COUNT_DISTINCT_SQL),
    "distinct_rows": (jobs.distinct_rows, steps.DISTINCT_ROWS_SQL),
    "attach_title_total": (jobs.attach_title_total, steps.attach_total_sql("name", "game_total_sales")),
    "attach_publisher_total": (jobs.attach_publisher_total, steps.attach_total_sql("publisher", "publisher_total_sales")),
    "attach_platform_total": (jobs.attach_platform_total, steps.attach_total_sql("platform", "platform_total_sales")),
    "attach_genre_total": (jobs.attach_genre_total, steps.attach_total_sql("genre", "genre_total_sales")),
    "global_rank": (jobs.global_rank, steps.GLOBAL_RANK_SQL),
    "sort_desc": (jobs.sort_desc, steps.SORT_DESC_SQL),
    "bottom_k": (jobs.bottom_k, steps.BOTTOM_K_SQL),
    "top_k": (jobs.top_k, steps.TOP_K_SQL),
    "share_of_total": (jobs.share_of_total, steps.GENRE_SHARES_SQL),
    "map_labels": (jobs.map_labels, steps.PLATFORM_COLOUR_LABELS_SQL),
    "rank_movement": (jobs.rank_movement, quality.RANK_MOVEMENT_SQL),
    "new_titles_per_year": (jobs.new_titles_per_year, analytics.NEW_TITLES_PER_YEAR_SQL),
    "near_duplicate_titles": (jobs.near_duplicate_titles, network.NEAR_DUPLICATE_TITLES_SQL),
    "clean_sales_sheet": (jobs.clean_sales_sheet, quality.CLEAN_SALES_SHEET_SQL),
    "enriched_reports": (jobs.enriched_reports, matching.ENRICHED_REPORTS_SQL),
    "fill_sheet_gaps": (jobs.fill_sheet_gaps, quality.FILL_SHEET_GAPS_SQL),
    "release_sales_curve_by_genre": (jobs.release_sales_curve_by_genre, feed.release_sales_curve_by_genre_sql(sheet.TYPED_SALES_CTE)),
    "reporting_completeness": (jobs.reporting_completeness, feed.REPORTING_COMPLETENESS_SQL),
    "series_totals": (jobs.series_totals, analytics.SERIES_TOTALS_SQL),
    "publisher_components": (jobs.publisher_components, network.PUBLISHER_COMPONENTS_SQL),
}


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, odd_dir, con, name):
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    columns, expected = duck_rows(con, sql)
    assert df.columns == columns
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
