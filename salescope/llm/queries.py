"""Each operator applied to the whole stored tables of a folder.

The folder holds ``documents`` (doc_id, text), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text) as Parquet. Vocabulary files come from the folder in the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import audit, bpe, brown, clusters, contamination, html, neardup, passages, personal, quality, urls, word_bpe, wordpiece
from salescope.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document, to plan training budgets."""
    return wordpiece.token_counts(_table(spark, folder, "documents"), wordpiece.read_pieces(_vocabulary("piece_bpe_32k.model")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of test items, and of which."""
    return contamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a byte-level BPE vocabulary and decoded again, as digests."""
    return bpe.encoded_digests(spark, _table(spark, folder, "documents"), bpe.read_ranks(_vocabulary("byte_bpe_50k.tiktoken")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge_documents(_table(spark, folder, "documents")).drop("cleaned")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur more than once, as a digest."""
    return passages.repeated_passage_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' urls to allow and which to block, and the rule that decided."""
    return urls.judge_urls(_table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the strict kinds and all spans."""
    return personal.personal_data_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_texts(_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document and whether it stays as the group's one copy."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under models learned on six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return brown.score_documents(_table(spark, folder, "documents"), held_out)


def word_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a lower-casing BPE vocabulary and decoded again, as digests."""
    return word_bpe.encoded_digests(_table(spark, folder, "documents"), word_bpe.read_vocabulary(_vocabulary("word_bpe_49k.json")))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding and how far it lies from the centroid."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order of the filters."""
    return audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
