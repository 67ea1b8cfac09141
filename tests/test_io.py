"""CSV and table round trips: load once, export, read back, rerun."""

from __future__ import annotations

import os

from helpers import rows_of
from salescope.plans import ingest, quality, sheet
from salescope.sources.tables import read_sheet


def test_export_round_trip_keeps_text_exactly(spark, odd_dir, scratch):
    typed = sheet.typed_sales(read_sheet(spark, odd_dir))
    enriched = sheet.enriched_sales(typed)
    out = os.path.join(scratch, "io-export")
    ingest.export_enriched_csv(enriched, out)
    ingest.export_enriched_csv(enriched, out)  # a rerun replaces the files
    back = ingest.read_export(spark, out)
    assert back.columns == list(sheet.ENRICHED_COLUMNS)
    assert rows_of(back) == rows_of(ingest.csv_text(enriched))
    padded = [r["name"] for r in back.select("name").collect() if r["name"] and r["name"] != r["name"].strip()]
    assert padded, "names with surrounding spaces survive the export"


def test_quarantine_split_covers_every_row(spark, odd_dir, scratch):
    raw = read_sheet(spark, odd_dir)
    root = os.path.join(scratch, "io-quarantine")
    quality.split_bad_rows(raw, f"{root}/bad", f"{root}/good")
    bad = spark.read.parquet(f"{root}/bad")
    good = spark.read.parquet(f"{root}/good")
    assert bad.count() + good.count() == raw.count()
    assert bad.where("size(bad_columns) = 0").count() == 0
    assert good.columns == list(sheet.TYPED_COLUMNS)
