"""Language-model scores: the plain model exactly, the class model on texts it has not seen."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salescope.llm import brown


def made_up_texts():
    """Sentences in which nouns follow articles and verbs follow nouns, with many rare names."""
    rng = random.Random(2)
    nouns, verbs = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]
    sentence = lambda: f"the {rng.choice(nouns)} {rng.choice(verbs)} a {rng.choice(nouns)} Name{rng.randrange(3000)}."
    return [(i, " ".join(sentence() for _ in range(rng.randint(1, 30)))) for i in range(300)] + [(300, None), (301, ""), (301, ""), (None, "the\tÉcole x")]


def test_scores(spark):
    docs = made_up_texts()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit(1)).repartition(4)
    rows = brown.score_documents(frame, F.col("doc_id") % 5 == 2).collect()
    assert len(rows) == len(docs)
    words = {i: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + [""] for i, t in docs}
    counts = Counter(w for i, _ in docs if i is None or i % 5 != 2 for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.held_out == (r.doc_id is not None and r.doc_id % 5 == 2)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)


def key_of(word: bytes) -> int:
    return int(brown.keys_of([word])[0])


def trained(spark, **sizes):
    texts = brown.keyed_texts(spark.createDataFrame(made_up_texts(), "doc_id long, text string").repartition(3), "doc_id", "text")
    model, words = brown.fit(texts, brown.count_words(texts), vocabulary=30, classes=8, **sizes)
    return model, {r.key: (r.n, r["class"]) for r in words.collect()}


@pytest.mark.parametrize("common", [300_000, 20])
def test_probabilities_add_up_to_one(spark, common):
    model, words = trained(spark, common=common)
    n, own = np.array(list(words.values())).T
    unseen = 8 + np.arange(brown.FORMS)
    inside = np.bincount(own, 10 ** model.inside(n, own), minlength=15)
    inside[unseen] += 10 ** model.inside(np.zeros(brown.FORMS, int), unseen)
    assert np.allclose((10**model.log_next).sum(axis=1), 1) and np.allclose(inside[own], 1)


def test_every_frequent_word_has_a_class_of_words_used_alike(spark):
    _, words = trained(spark)
    assert all((own < 8) == (n >= brown.FREQUENT) for key, (n, own) in words.items() if key != key_of(b""))
    nouns, verbs = ({words[key_of(f"{kind}{i}".encode())][1] for i in range(40)} for kind in "nv")
    assert not nouns & verbs


def test_scores_equal_a_plain_walk_through_the_text(spark, monkeypatch):
    """Also when most words are too rare to be sent to the tasks and are joined."""
    model, words = trained(spark, common=20)
    monkeypatch.setattr(brown, "fit", lambda *_: (model, spark.createDataFrame([(w, *v) for w, v in words.items()], "key long, n long, class int")))
    docs = [(i, t) for i, t in made_up_texts() if i is not None][::7] + [(900, "New words, new. the n1 the n1 É"), (901, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.score for r in brown.score_documents(frame).collect()}
    for i, text in docs:
        score, context = 0.0, 14
        for word in brown.tokens((text or "").encode()):
            key = key_of(word)
            n, own = words.get(key) or (0, 8 + brown.form_of(word))
            score += model.log_next[context, own] + float(model.inside(np.array([n]), np.array([own]))[0])
            context = model.words[key][1] if key in model.words else 8 + brown.form_of(word) if word else 14
        assert found[i] == pytest.approx(score), text


def test_texts_are_cut_into_words_once(spark):
    """All passes read the stored numbers, so the text column is not read again."""
    seen = spark.sparkContext.accumulator(0)

    def read(text):
        seen.add(1)
        return text

    texts = [(i, f"made up text {i}") for i in range(20)]
    frame = spark.createDataFrame(texts, "doc_id long, text string").withColumn("text", F.udf(read, "string")("text"))
    assert brown.score_documents(frame, F.col("doc_id") % 5 == 2).count() == seen.value == 20


def test_numbers_stand_for_the_tokens_of_each_text():
    # Made up: white space of all kinds, control characters that are none, and bytes that are no UTF-8.
    texts = [b" A b\tB\x0bc\x0c\r\n ", b"", b"  ", "École É a\x1cb\x00  x".encode(), b"b", b"\xff\xfe a"]
    keys, numbers = brown.number_words(pa.array([b"cut off", *texts], pa.binary()).slice(1))
    assert keys[numbers].tolist() == brown.keys_of(w for t in texts for w in brown.tokens(t)).tolist()
    assert len(set(keys.tolist())) == len(keys)


def test_packets_of_any_size_give_the_same_scores(spark, monkeypatch):
    frame = spark.createDataFrame(made_up_texts(), "doc_id long, text string").coalesce(1)
    scores = lambda: sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, round(r.score, 6)) for r in brown.score_documents(frame, F.col("doc_id") % 5 == 2).collect())
    whole = scores()
    monkeypatch.setattr(brown, "PACKET", 2_000)
    assert scores() == whole


def test_exchange_finds_the_classes_of_a_regular_language():
    follow = np.zeros((9, 9))
    for a in range(4):
        for b in range(4, 8):
            follow[a, b] = follow[b, a] = 50 + 7 * a + b
    follow[8, 0] = follow[7, 8] = 5
    own = brown.exchange_classes(follow, 3)
    assert len(set(own[:4])) == len(set(own[4:8])) == 1 and len(set(own)) == 3


def test_no_documents(spark):
    assert brown.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_training_text(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = brown.score_documents(docs, F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
