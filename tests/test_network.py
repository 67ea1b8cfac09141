"""Publisher families and near-duplicate titles against brute-force versions."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from salescope.plans import network, sheet
from salescope.sources.tables import read_sheet


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title = {}
    for pub, title in edges:
        find(pub)
        by_title.setdefault(title, []).append(pub)
    for pubs in by_title.values():
        for a, b in zip(pubs, pubs[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in groups.values() for p in ms}


def test_components_of_a_long_chain(spark):
    # Made-up publishers linked in a chain through shared titles, plus a loner.
    rows = [(f"T{i}", f"P{i:02d}") for i in range(25)] + [(f"T{i}", f"P{i + 1:02d}") for i in range(24)]
    rows.append(("Solo", "Z"))
    typed = spark.createDataFrame(rows, "name string, publisher string")
    got = {r["publisher"]: (r["component"], r["size"]) for r in network.publisher_components(typed).collect()}
    assert got["P24"] == ("P00", 25) and got["Z"] == ("Z", 1)


def test_components_match_union_find(spark, odd_dir):
    typed = sheet.typed_sales(read_sheet(spark, odd_dir))
    edges = [(r["publisher"], r["name"]) for r in network.publisher_title_edges(typed).collect()]
    expected = union_find_components(edges)
    for r in typed.where("publisher IS NOT NULL AND name IS NULL").select("publisher").distinct().collect():
        expected.setdefault(r["publisher"], (r["publisher"], 1))
    got = {r["publisher"]: (r["component"], r["size"]) for r in network.publisher_components(typed).collect()}
    assert got == expected


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_near_duplicates_match_brute_force(spark, odd_dir):
    typed = sheet.typed_sales(read_sheet(spark, odd_dir))
    names = {}
    for r in typed.where("publisher IS NOT NULL AND name IS NOT NULL").select("publisher", "name").collect():
        names.setdefault(r["publisher"], set()).add(r["name"].strip().lower())
    expected = {
        (p, a, b)
        for p, ns in names.items()
        for a, b in itertools.combinations(sorted(ns), 2)
        if one_edit_apart(a, b)
    }
    got = {(r["publisher"], r["name_a"], r["name_b"]) for r in network.near_duplicate_titles(typed).collect()}
    assert got == expected and expected


def test_near_duplicates_small_cases(spark):
    # Invented titles: a replacement, an insertion, accented letters, a two-edit pair and a case-only pair.
    rows = [("Quest", "A"), ("Qwest", "A"), ("Quests", "A"), ("Café", "A"), ("Cafe", "A"), ("Ab", "A"), ("Ba", "A"),
            ("Same", "A"), ("SAME", "A"), ("Quest", "B")]
    typed = spark.createDataFrame(rows, "name string, publisher string")
    got = {(r["name_a"], r["name_b"]) for r in network.near_duplicate_titles(typed).collect()}
    assert got == {("quest", "qwest"), ("quest", "quests"), ("cafe", "café")}


def test_components_of_a_chain_in_the_worst_order(spark):
    # Made-up publishers: the smallest name at one end, the others descending towards the far end.
    order = [0, *range(400, 0, -1)]
    rows = [(f"T{i}", f"P{p:03d}") for i, pair in enumerate(zip(order, order[1:])) for p in pair]
    families = network.publisher_components(spark.createDataFrame(rows, "name string, publisher string"))
    assert {(r["component"], r["size"]) for r in families.collect()} == {("P000", 401)}


def test_titles_are_dealt_out_a_few_times_however_long(spark):
    titles = spark.createDataFrame([("P", "x" * n) for n in (0, 1, 2, 7, 8, 500)], "publisher string, folded string")
    assert max(r[0] for r in titles.select(F.size(network.shared_halves("folded"))).collect()) <= 4


def test_many_titles_with_the_same_half_match_all_pairs(spark):
    # Made-up series, long enough to be compared by deletions, beside short titles that are compared directly.
    series = [f"saga of the fox {n}" for n in range(2 * network.FEW)] + [f"{n} saga of the fox" for n in range(2 * network.FEW)]
    short = ["", "a", "b", "ab", "ba", "aab", "aba", "é", "éa", "abcdefg", "abcdefgh", "bcdefgh", "abcdxefgh"]
    typed = spark.createDataFrame([(p, t) for p in "PQ" for t in series + short], "publisher string, name string")
    got = sorted(tuple(r) for r in network.near_duplicate_titles(typed).collect())
    pairs = [(a, b) for a, b in itertools.combinations(sorted(series + short), 2) if one_edit_apart(a, b)]
    assert got == [(p, a, b) for p in "PQ" for a, b in pairs]
