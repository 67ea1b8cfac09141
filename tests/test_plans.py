"""Physical plans stay JVM-side, push filters into the scan and plan top-k as a bounded merge."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from salescope import jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name",
    ["top_titles", "top_publishers", "top_on_platform", "top_by_source_rank", "top_ranked", "top_genre_year"],
)
def test_top_k_is_take_ordered(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_platform_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(jobs.top_on_platform(spark, small_dir))
    assert "PushedFilters: [IsNotNull(platform), EqualTo(platform,PQ4)]" in plan


def test_year_range_reaches_the_scan_as_columns_only(spark, small_dir):
    plan = plan_of(jobs.top_region_year(spark, small_dir))
    assert "ReadSchema: struct<name:string,year:string,eu_sales:string>" in plan


def test_enrichment_windows_only_over_range_counts(spark, small_dir):
    plan = plan_of(jobs.enriched_sales(spark, small_dir))
    tree = plan.split("\n\n")[0]
    assert tree.count("Window (") == 1
    window_input = tree.split("Window (")[1]
    assert window_input.index("HashAggregate") < window_input.index("Scan")
    assert "PythonUDF" not in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    tree = plan_of(jobs.top_titles_per_genre(spark, small_dir)).split("\n\n")[0]
    exchange_below_window = tree.split("Window (")[1]
    assert exchange_below_window.index("WindowGroupLimit") < exchange_below_window.index("Exchange")
    assert exchange_below_window.count("WindowGroupLimit") == 2
