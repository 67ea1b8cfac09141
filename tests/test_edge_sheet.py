"""The 14-row edge-case sheet: every NULL, tie and parsing rule with its expected answer."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import rows_of
from salescope import jobs
from salescope.plans import reports, sheet

# Invented rows: wrong stated totals, NULL keys and regions, a comma and doubled
# quotes inside a field, an unparseable rank and measure, ties that exist only as decimals.
EDGE_CSV = '''Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales
1,Alpha Run,Wii,2006,Sports,Northwind,10.00,5.00,2.00,1.00,18.00
2,Bolt Quest,PS4,2012,Action,Activision,4.00,3.00,0.50,0.50,8.01
3,Bolt Quest,X360,2010,Action,Activision,5.00,2.00,0.00,1.00,8.00
4,Cedar Tale,PS2,2001,Action-Adventure,Northwind,3.00,2.00,1.00,0.00,6.00
5,"Dune, Part ""II""",PS4,2012,Racing,Eastgate,1.00,4.00,0.00,0.00,5.00
6,Glint,PS4,2010,Action,Eastgate,2.00,1.00,,0.50,3.50
7,Cedar Tale,GB,2002,Action-Adventure,Northwind,1.00,1.00,1.00,0.00,3.00
8,Echo,DS,N/A,Puzzle,N/A,1.00,0.50,0.50,0.00,2.00
9,Fjord,DS,2010,Action,,1.00,0.50,0.00,0.00,1.50
10,Glint,Wii,2010,Action,Eastgate,0.50,0.25,0.25,0.00,1.00
11,Haze Drift,PS3,2010,Action,Eastgate,0.10,0.20,0.00,0.00,0.30
12,Haze Drift,X360,2010,Action,Eastgate,0.30,0.00,0.00,0.00,0.30
13,,Wii,2012,Sports,Northwind,3.00,3.50,0.00,0.50,0.20
x,Iris,PC,2001,Strategy,Westport,oops,0.10,0.00,0.00,0.10
'''

DUNE = 'Dune, Part "II"'


def pairs(df, a, b):
    return [(r[a], r[b]) for r in df.collect()]


@pytest.mark.parametrize("name", ["enriched_sales", "top_titles", "publisher_share_by_year", "current_reports"])
def test_reports_same_with_ansi_off(spark, odd_dir, name):
    on = rows_of(getattr(jobs, name)(spark, odd_dir))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = rows_of(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert on == off
