"""Jobs on a cluster whose machines mount one checkpoint folder under the same ``file:`` path."""

from __future__ import annotations

import datetime as dt

import pytest

from salescope import jobs
from salescope.sources.storage import checkpoint_root
from salescope.sources.tables import REPORT_SCHEMA, SHEET_SCHEMA

#: Rows that each job returns for the tables below.
ROWS = {
    jobs.attach_genre_total: 4,
    jobs.attach_publisher_total: 4,
    jobs.attach_platform_total: 4,
    jobs.attach_title_total: 4,
    jobs.csv_sink: 4,
    jobs.ctas_parquet: 4,
    jobs.dimension_totals: 10,
    jobs.current_reports: 3,
    jobs.clean_sales_sheet: 4,
    jobs.enriched_reports: 3,
    jobs.export_enriched_csv: 4,
    jobs.enriched_sales: 4,
    jobs.global_rank: 4,
    jobs.fill_sheet_gaps: 4,
    jobs.publisher_components: 3,
    jobs.quarantine_bad_rows: 1,
    jobs.rank_movement: 0,
    jobs.reports_as_of: 1,
    jobs.sales_outliers: 0,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    sheet = [
        ("1", "Red Fox", "AB", "2019", "Action", "Oak", "1.0", "0.5", "0.2", "0.1", "1.8"),
        ("2", "Red Fox", "CD", "2020", "Action", "Elm", "0.5", "0.5", "0.0", "0.0", "1.0"),
        ("3", "Blue Hen", "AB", "2020", "Puzzle", None, "0.2", "0.1", "0.1", "0.0", "0.4"),
        ("x", "Old Owl", "AB", "soon", "Puzzle", "Ash", "0.1", "0.1", "0.1", "0.0", "0.3"),
    ]
    week = dt.date(2020, 1, 6)
    reports = [(i, "Red Fox", "AB", "EU", week + dt.timedelta(7 * i), 10.0, "shop", dt.datetime(2020, 3, 1)) for i in range(3)]
    platforms = [("AB", "Alpha Box", "Acme", "home", 2010, None, "navy")]
    tables = {
        "game_sales": (sheet, SHEET_SCHEMA),
        "sales_reports": (reports, REPORT_SCHEMA),
        "platform_info": (platforms, "platform string, platform_name string, maker string, kind string, launch_year int, end_year int, colour string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", ROWS, ids=lambda job: job.__name__)
def test_jobs_store_their_work_in_a_mounted_folder(spark, folder, monkeypatch, job):
    assert checkpoint_root(spark).startswith("file:/")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    assert job(spark, folder).count() == ROWS[job]
