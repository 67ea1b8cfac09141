"""Reports on small made-up tables, with the expected rows written out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salescope.plans import analytics, feed, quality, sheet
from salescope.sources.tables import SHEET_COLUMNS

SHEET = ", ".join(f"{c} string" for c in SHEET_COLUMNS)
REPORTS = "report_id long, name string, platform string, region string, week_start date, units double, source string, reported_at timestamp"


def sheet_row(name, year="2001", publisher="Acme", na="1.00", platform="AB", genre="Action"):
    return ("1", name, platform, year, genre, publisher, na, "0.10", "0.00", "0.00", "1.10")


def test_series_totals(spark):
    names = ["Iron Saga", "IRON SAGA II", " Iron Saga: Dawn ", "Iron Saga 10: Dusk", "Solo", "solo", "X", ": The End", "Mix 3D", None]
    rows = [sheet_row(n, year=str(2001 + i)) for i, n in enumerate(names)]
    got = analytics.series_totals(sheet.typed_sales(spark.createDataFrame(rows, SHEET))).collect()
    assert [tuple(r) for r in got] == [("iron saga", 4, 4, dt.date(2001, 1, 1), dt.date(2004, 1, 1), Decimal("4.40"))]


def test_clean_sales_sheet(spark):
    rows = [
        sheet_row("Iron Saga", na="0,35"),
        sheet_row(" IRON SAGA", na="0.35"),
        sheet_row("Iron Saga", na="1,234"),
        sheet_row("n/a", publisher="unknown", genre=" "),
        sheet_row("Duo"),
        sheet_row("DUO"),
    ]
    got = quality.clean_sales_sheet(spark.createDataFrame(rows, SHEET)).collect()
    assert sorted((str(r.name), r.publisher, r.genre, r.na_sales) for r in got if r.name != "Iron Saga") == [
        ("Duo", "Acme", "Action", Decimal("1.00")),
        ("None", None, None, Decimal("1.00")),
    ]
    assert {r.na_sales for r in got if r.name == "Iron Saga"} == {Decimal("0.35"), None} and len(got) == 4


def test_reporting_completeness(spark):
    week = dt.date(2020, 1, 6)
    at = lambda days, micros=0: dt.datetime(2020, 1, 13, tzinfo=dt.UTC) + dt.timedelta(days=days, microseconds=micros)
    rows = [
        (1, "A", "AB", "eu ", week, 2.0, "s", at(-1)),
        (1, "A", "AB", "eu ", week, 2.0, "s", at(-1)),
        (2, "A", "AB", "EU", week, 4.0, "s", at(7, 1)),
        (3, "A", "AB", "NA", week, None, "s", at(7)),
        (4, "B", "AB", "JP", week, 4.0, "s", at(28)),
        (5, "B", "AB", "??", week, 9.0, "s", at(90)),
    ]
    got = feed.reporting_completeness(spark.createDataFrame(rows, REPORTS)).orderBy("weeks_after").collect()
    assert [tuple(r) for r in got] == [(0, 1, 2.0, 0.25), (1, 2, 2.0, 0.25), (2, 2, 4.0, 0.5), (3, 2, 4.0, 0.5), (4, 3, 8.0, 1.0)]


def test_sales_curve_by_genre(spark):
    curve = spark.createDataFrame(
        [("Duo", "AB", 0, 4.0), ("Duo", "AB", 2, None), ("Trio", "AB", 0, -1.0), ("Lost", "AB", 0, 7.0)], "name string, platform string, week_number int, units double"
    )
    genres = [("duo ", "Sports"), ("DUO", "Action"), ("Duo", "Action"), ("Trio", "Sports"), ("Trio", "Action"), ("Lost", None)]
    typed = sheet.typed_sales(spark.createDataFrame([sheet_row(n, genre=g) for n, g in genres], SHEET))
    got = feed.release_sales_curve_by_genre(curve, typed).orderBy("week_number").collect()
    assert [tuple(r) for r in got] == [("Action", 0, 2, 1.5), ("Action", 2, 0, None)]
