"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import neardup
from salescope.llm.shingles import normalised, shingle_hashes


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(docs, percent=85):
    sets, group = [shingles(t) for _, t in docs], {i: i for i, _ in docs}
    for a in range(len(docs)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((group[docs[a][0]], group[docs[b][0]]))
                group = {i: x if g == y else g for i, g in group.items()}
    return {i: (len(s), group[i]) for (i, _), s in zip(docs, sets)}


def made_up_documents():
    rng = random.Random(11)
    docs = []
    for family in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 60, 150, 400]))]
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            words = copy if rng.random() < 0.3 else words
            docs.append(" ".join(copy))
    docs += [None, "", " \n", "", "one two", "One\ttwo ", "one", docs[0], docs[0].upper().replace(" ", "\n")]
    rng.shuffle(docs)
    return [(3 * i + 7, text) for i, text in enumerate(docs)]


def test_groups_equal_those_of_all_pairs(spark):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit("clash")).repartition(5)
    expected = plain_groups(docs)
    rows = neardup.near_duplicates(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(docs)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    frame = spark.createDataFrame([(5, text), (5, text), (None, text), (None, "z")], "doc_id long, text string")
    rows = {(r.doc_id, r.component_id, r.kept) for r in neardup.near_duplicates(frame).collect()}
    assert rows == {(5, 5, True), (None, 5, False), (None, None, True)}
    assert neardup.near_duplicates(frame.where(F.lit(False))).count() == 0


def test_blocks_of_a_large_meeting_find_the_same_links(spark):
    docs = made_up_documents()
    rows = spark.createDataFrame([(str(i).encode(), (t or "").encode()) for i, t in docs], "key binary, text binary")
    bands = {k: neardup.band_keys(neardup.min_hashes(shingle_hashes(normalised(t)))).tolist() if t.split() else [] for k, t in ((str(i).encode(), (t or "").encode()) for i, t in docs)}
    banded = spark.createDataFrame(list(bands.items()), "key binary, bands array<long>")
    count = lambda block: neardup.connected_components(neardup.similar_text_links(banded, rows, block=block), "a", "b").groupBy("component").count().select("count").orderBy("count").collect()
    assert count(2) == count(1000)


def test_near_copies_are_compared_with_their_leader_only(monkeypatch):
    rng = np.random.default_rng(3)
    text = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([text[i % 7 :], rng.integers(0, 2**63, 5, dtype=np.uint64)])) for i in range(800)]
    sketches = np.array([neardup.odd_sketch(neardup.min_hashes(s)) for s in sets])
    compared = []
    real = neardup.similar
    monkeypatch.setattr(neardup, "similar", lambda a, b, percent: compared.append(1) or real(a, b, percent))
    links, group = neardup.spanning_links(sketches, sets, 85, leader=5)
    assert len(links) == len(compared) == 799 and (group == 5).all()


def test_texts_made_to_collide_in_a_wrapping_hash_stay_apart():
    """Thue-Morse sequences: any sum of their letters weighted by powers is equal modulo 2^64."""
    turn = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    a, b = (t.encode() for t in (turn, turn.translate(str.maketrans("ab", "ba"))))
    assert not np.array_equal(shingle_hashes(a), shingle_hashes(b))


@pytest.mark.parametrize("percent", [85, 80])
def test_sketches_and_bands_of_similar_sets_meet(percent):
    rng = np.random.default_rng(1)
    for _ in range(200):
        common = rng.integers(0, 2**63, 10 * percent, dtype=np.uint64)
        a, b = (np.unique(np.concatenate([common, rng.integers(0, 2**63, 500 - 5 * percent, dtype=np.uint64)])) for _ in range(2))
        x, y = (neardup.min_hashes(s) for s in (a, b))
        assert np.bitwise_count(neardup.odd_sketch(x) ^ neardup.odd_sketch(y)).sum() <= neardup.max_different_bits(percent)
        assert (neardup.band_keys(x, percent) == neardup.band_keys(y, percent)).any()


def test_groups_at_a_lower_similarity(spark):
    words = [f"w{i}" for i in range(200)]
    docs = []
    for family in range(30):
        own = [f"{w}f{family}" for w in words]
        # Each changed word takes five runs of words with it: 20 of 196, a similarity of 0.81.
        docs += [(2 * family, " ".join(own)), (2 * family + 1, " ".join("x" if i in (30, 70, 110, 150) else w for i, w in enumerate(own)))]
    rows = neardup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(docs, 80)
    assert sum(r.kept for r in rows) == 30
