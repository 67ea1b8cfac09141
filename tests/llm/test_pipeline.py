"""The stages of the corpus pipeline, each on what the last one kept, with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["river", "stone", "walks", "under", "seven", "quiet", "maps", "lantern"]) + str(rng.randrange(900)) for _ in range(n)) + "."
    plain, item = prose(60), prose(30)
    # Made-up contact data.
    private = prose(30) + " Write to jo.doe@example.com today. " + prose(20)
    rows = [
        (1, plain, "en", "a", 0),
        (2, plain, "en", "a", 0),
        (3, prose(40) + " " + item + " " + prose(9), "en", None, None),
        (4, private, None, "b", 1),
        (5, None, "en", "b", 0),
        (6, "", "en", "b", 0),
        (7, "menu | home | about | shop | menu | home | about | shop | help | links | maps | more | press | x | y | z | q", "en", "b", 0),
        (8, prose(50) + "\nall rights reserved", "en", "b", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, cleaned string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, texts = [], {}
    for name, stage in pipeline.STAGES:
        path = str(tmp_path / stage.__name__)
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        kept.append(sorted(r.doc_id for r in docs.collect()))
        assert stage is pipeline.encode or docs.columns == before.columns
        texts = {r.doc_id: r.text for r in docs.collect()}
    assert kept == [[1, 2, 3, 4, 8], [1, 3, 4, 8], [1, 4, 8], [1, 4, 8], [1, 4, 8]]
    assert texts[1] == plain and "<EMAIL>" in texts[4] and "@" not in texts[4] and "reserved" not in texts[8]


def test_copies_with_a_fifth_of_their_runs_changed_go(spark, tmp_path):
    words = [f"w{i}" for i in range(200)]
    copy = ["x" if i in (30, 70, 110, 150) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()] == [1]


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    first, second, third = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(1, first, "x"), (1, first, "y"), (2, first, "x"), (2, second, "x"), (None, third, "x"), (None, third, "x"), (None, None, "x"), (3, third, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "", first, second, third]


def test_run_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert pipeline.run(spark, str(tmp_path)).count() == 0
