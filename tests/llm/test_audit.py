"""The filter audit against applying every order of filters to every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from salescope.llm import audit


def plain_audit(docs, labels):
    """Every order applied step by step; docs are (id, text, part)."""
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    fails = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (other or "") == text for j, other, _ in docs)
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), copy)
        fails.append({f for f, failed in zip("ABCDE", tests) if failed})
    expected, removed_in_all = {}, Counter()
    for part in {p or "" for _, _, p in docs}:
        members = [n for n, d in enumerate(docs) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                removed_in_all[part, f] += len(gone)
                failing = [n for n in members if f in fails[n]]
                expected[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(fails[n] == {f} for n in members),
                    sum(docs[n][0] in good for n in gone),
                    sum(docs[n][0] in toxic for n in gone),
                )
    return {key: (*value, removed_in_all[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}


def test_equals_every_order_applied_in_turn(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["river", "Stone", "WALKS", "under", "a"]) + (str(rng.randrange(500)) if rng.random() < 0.8 else "")
    text = lambda: rng.choice([" ", "\n", "\t "]).join(word() for _ in range(rng.choice([3, 60, 99, 100, 130, 400]))) + rng.choice(["", "", " #", " été"])
    docs = [(i, text(), rng.choice(["en", "de", None, ""])) for i in range(120)]
    docs += [(200 + i, docs[7][1], "en") for i in range(60)]  # a third of all rows holds one text
    docs += [(300, None, "en"), (301, "", "en"), (302, "  ", None), (None, docs[7][1], "en"), (None, None, None), (9, docs[9][1], "fr"), (9, "other", "fr"), (400, "WORD " * 30000, "de")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in [*range(0, 250, 2), 9, 9, None, 999]]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, row int").repartition(4)
    found = audit.audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(docs, labels)


def test_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
