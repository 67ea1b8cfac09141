"""Gap-free ranking at any partitioning, including heavy ties, and the cheap top-k ranks."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.operators.ranking import global_rank, rank_of_rows, top_k, top_k_per_group
from salescope.plans import sheet
from salescope.sources.tables import read_sheet

ORDER = [("v", True), ("k", False)]


@pytest.mark.parametrize("partitions", [1, 4, 17])
def test_rank_is_one_to_n(spark, odd_dir, partitions):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        typed = sheet.typed_sales(read_sheet(spark, odd_dir))
        ranked = sheet.enriched_sales(typed, partitions=partitions)
        ranks = [r["rank"] for r in ranked.select("rank").collect()]
        assert sorted(ranks) == list(range(1, typed.count() + 1))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_rank_follows_order_with_a_hot_key(spark):
    # One value holds a third of the rows, plus NULLs and exact repeats.
    rows = [(0.0 if i % 3 == 0 else float(i % 50) if i % 7 else None, i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "v double, k int")
    ranked = global_rank(df, ORDER, "rank", partitions=9).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 3001))
    by_rank = [(r["v"], r["k"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    key = [(v is None, -(v or 0.0), k) for v, k in by_rank]
    assert key == sorted(key)


def test_rank_of_chosen_rows_matches_brute_force(spark):
    # Made-up scores with ties and NULLs.
    rows = [(float(i % 13) if i % 9 else None, i % 5, i % 4) for i in range(400)]
    df = spark.createDataFrame(rows, "v double, k int, g int")
    chosen = top_k(df.where(F.col("g") == 1), ORDER, 7)
    got = rank_of_rows(df, chosen, ORDER, "rank").collect()

    def key(v, k):
        return (v is None, -(v or 0.0), k)

    assert len(got) == 7
    by_key = {}
    for r in got:
        by_key.setdefault(key(r["v"], r["k"]), []).append(r["rank"])
    for kk, ranks in by_key.items():
        before = sum(1 for v, k, _ in rows if key(v, k) < kk)
        assert sorted(ranks) == list(range(before + 1, before + 1 + len(ranks)))


def test_top_k_per_group(spark):
    # Made-up titles in two groups.
    rows = [("a" if i % 4 else "b", f"t{i}", float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "g string, name string, s double")
    got = top_k_per_group(df, ["g"], [("s", True), ("name", False)], 3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["position"], r["s"]))
    assert sorted(by_group["a"]) == [(1, 99.0), (2, 98.0), (3, 97.0)]
    assert sorted(by_group["b"]) == [(1, 96.0), (2, 92.0), (3, 88.0)]


def test_rank_is_one_to_n_when_ranges_are_coalesced(spark, odd_dir):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        typed = sheet.typed_sales(read_sheet(spark, odd_dir))
        ranked = global_rank(sheet.with_global_sales(typed), sheet.RANK_ORDER, "rank")
        assert sorted(r["rank"] for r in ranked.select("rank").collect()) == list(range(1, typed.count() + 1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from("abc"))), min_size=1, max_size=80),
    st.integers(1, 12),
)
def test_rank_matches_python_sort(spark, rows, partitions):
    # Made-up keys with many ties and NULLs.
    df = spark.createDataFrame([(None if v is None else float(v), k) for v, k in rows], "v double, k string")
    ranked = global_rank(df, ORDER, "rank", partitions=partitions).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))

    def key(v, k):
        return (v is None, -(v or 0.0), k is None, k or "")

    by_rank = [key(r["v"], r["k"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == sorted(by_rank)
