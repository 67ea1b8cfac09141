"""Preparing training text on a cluster whose machines mount one checkpoint folder under the same ``file:`` path."""

from __future__ import annotations

import pytest

import corpus_pipeline
from salescope.llm import queries as llm
from salescope.sources.storage import checkpoint_root

#: Rows that each job returns for the tables below.
ROWS = {
    corpus_pipeline.run: 3,
    llm.repeated_passages: 4,
    llm.url_verdicts: 2,
    llm.near_duplicate_documents: 4,
    llm.language_model_scores: 4,
    llm.embedding_clusters: 20,
    llm.filter_audit: 600,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    texts = [" ".join(f"{letter}{n}" for n in range(60)) for letter in "abca"]
    tables = {
        "documents": ([(i, text, "en", "web", len(text)) for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": ([(1, "one two three")], "item_id long, text string"),
        "labels": ([(1, 1, 0)], "doc_id long, quality int, toxic int"),
        "pages": ([(1, "http://a.example.com/de/1", ""), (2, "http://b.example.net/x", "")], "page_id long, url string, html string"),
        "embeddings": ([(i, [float(i % 5)] * 64, 0) for i in range(20)], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", ROWS, ids=lambda job: job.__name__)
def test_results_are_in_a_mounted_folder(spark, folder, monkeypatch, job):
    assert checkpoint_root(spark).startswith("file:/")
    monkeypatch.setattr(spark.sparkContext, "master", "spark://head:7077")
    assert job(spark, folder).count() == ROWS[job]
