"""Benchmark passages in documents against a scan of every window."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from salescope.llm.contamination import contamination_report, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    doc, hit, named = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        n = min(10, len(own))
        for s in range(len(own) - n + 1) if n else ():
            for d in range(len(doc) - n + 1):
                if doc[d : d + n] == own[s : s + n]:
                    hit |= set(range(d, d + n))
                    named |= {str(item_id)} - {"None"}
    return len(doc), len(hit), sorted(named)


def test_hits_equal_a_scan_of_all_windows(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices(["a", "b", "C", "d-e", "é", "9"], k=n))
    items = [(i, text(rng.choice([1, 2, 3, 9, 10, 11, 14, 25]))) for i in range(4, 30)] + [(1, None), (2, "..."), (None, text(12)), (3, "ÀB c")]
    items = [i for i in items if len(words(i[1])) != 1 or i[0] == 3]
    docs = [(i, text(rng.randint(0, 40)) + f" {items[i % len(items)][1]} " + text(5)) for i in range(60)] + [(60, None), (61, ""), (62, "Àb C x"), (62, "Àb C x")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 300):
        rows = find_passages(*frames, block_bytes=block_bytes).collect()
        assert len(rows) == len(docs)
        found = {r.doc_id: (r.n_words, sum(h.end - h.first for h in r.hits), list(r.item_ids)) for r in rows}
        assert found == {i: plain(t, items) for i, t in docs}


def test_report_digests_the_items_sorted_as_text(spark):
    items = [(9, "one two three"), (10, "two"), (None, "three four"), (11, "absent")]
    docs = [(1, "One, two: three four"), (2, None), (3, "nothing here"), (4, "two")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("x")), spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in contamination_report(*frames).collect()}
    for doc_id, text in docs:
        n_words, n_hit, named = plain(text, items)
        digest = hashlib.sha256(",".join(named).encode()).hexdigest()
        assert tuple(rows[doc_id])[1:6] == (n_words, n_hit, len(named), digest, n_hit > 0)


def test_no_items(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    row = contamination_report(docs, spark.createDataFrame([], "item_id long, text string")).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (3, 0, 0, False)
