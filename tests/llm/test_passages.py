"""Removed passages against a count of every window, and suffix arrays against plain sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.llm import passages
from salescope.llm.suffixes import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=60) | st.text("ab", max_size=60))
def test_suffix_array_equals_sorting(text):
    data = text.encode()
    order = suffix_array(np.frombuffer(data, np.uint8))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = common_prefixes(data, order, 5, np.arange(len(data)))
    for a, b in zip(order, order[1:]):
        limit = next((n for n in range(5) if data[a + n : a + n + 1] != data[b + n : b + n + 1] or b + n >= len(data)), 5)
        assert shared[b] == limit


def plain(texts: list[bytes], length: int) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1)
        out.append((len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_removal_equals_a_count_of_all_windows(spark):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice(["the ", "of ", "é", "stone. ", "x", "lantern ", "\n"]) + str(rng.randrange(99)) for _ in range(n))
    common = [prose(60), prose(45), prose(200)]
    texts = [None, "", "short", "a" * 150, "b" * 700, "ab" * 300 + "c", "c" + "ab" * 120, "b" * 230]
    for _ in range(40):
        part = rng.choice(common)
        cut = rng.randrange(len(part) // 2)
        texts.append(prose(rng.randint(0, 80)) + part[cut : rng.randint(cut + 10, len(part))] + prose(rng.randint(0, 60)))
    texts += [texts[10], texts[11][:-1] + "!", common[2], common[2]]
    frame = spark.createDataFrame([(i if i != 3 else None, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("key", F.lit(0)).repartition(4)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.remove_repeated_passages(frame).collect()}
    whole = passages.texts_with_repeats(frame).collect()
    for sizes in ({"shard_runs": 5}, {"common_runs": 3}, {"common_runs": 0}):
        assert sorted(passages.texts_with_repeats(frame, **sizes).collect()) == sorted(whole)
    expected = plain([(t or "").encode() for t in texts], 200)
    assert rows == {i if i != 3 else None: e for i, e in enumerate(expected)}


def test_common_passage_with_other_text_around_it_is_split(spark):
    """Every text ends and begins anew around the same passage; some agree for a few more bytes."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh ", k=40))
    passage = "".join(word() for _ in range(12))
    texts = [word() * 3 + "xyz"[: i % 4] + passage + "123"[: i % 3] + word() * 2 for i in range(90)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rest = sorted(bytes(r.rest) for r in passages.texts_with_repeats(frame, common_runs=20).collect())
    assert rest == sorted(kept for *_, kept in plain([t.encode() for t in texts], 200))


def test_report_digests_what_is_kept(spark):
    shared = "".join(chr(97 + i * i % 23) for i in range(230))
    texts = ["one " + shared, shared + " two", None, "short", "é" * 90]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in passages.repeated_passage_report(frame).collect()}
    expected = plain([(t or "").encode() for t in texts], 200)
    assert rows == {i: (*counts, hashlib.sha256(kept).hexdigest()) for i, (*counts, kept) in enumerate(expected)}


def test_no_documents(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
