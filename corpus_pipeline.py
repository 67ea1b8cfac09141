"""From raw documents to token ids, in stages that each work on what the last one kept.

    python corpus_pipeline.py /data/tables /data/encoded

Rejected by the quality rules, repeated nearly word for word, or holding a passage of a
benchmark: such documents go. Personal data is masked in those that stay, and the rest
is encoded for training. Every stage is written as Parquet before the next one reads it,
so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import bpe, contamination, neardup, personal, quality
from salescope.sources.storage import scratch_path
from salescope.sources.tables import table_path


def _as_rows(docs: DataFrame) -> DataFrame:
    """``text`` beside the whole ``row``, which operators pass through in place of an id."""
    return docs.select("text", F.struct(*(docs[c] for c in docs.columns)).alias("row"))


def _columns(docs: DataFrame, text: F.Column | None = None) -> list[F.Column]:
    """The columns of ``docs`` out of ``_row``, with a new text and its length if given."""
    changed = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return [changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns]


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and failing lines from the others."""
    judged = quality.judge_documents(_as_rows(docs), id_col="row").withColumnRenamed("doc_id", "_row")
    return judged.where("kept").select(*_columns(docs, F.col("cleaned")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word runs or more.

    A document is its id with its text, so rows that repeat an id, or have none, are told
    apart by what they say. Of rows equal in both, one stays.
    """
    digest = F.md5(F.coalesce(F.col("text"), F.lit("")))
    named = docs.select(F.struct("doc_id", digest.alias("digest")).alias("document"), "text")
    other = (F.col("document.doc_id").alias("_id"), F.col("document.digest").alias("_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))
    found = neardup.near_duplicates(named, id_col="document", percent=80).withColumnRenamed("doc_id", "document")
    kept = docs.join(found.where(~F.col("kept")).select(*other).distinct(), same, "left_anti")
    repeated = named.groupBy("document").count().where("count > 1").select(*other)
    if repeated.isEmpty():
        return kept
    once, often = (kept.join(repeated, same, how) for how in ("left_anti", "left_semi"))
    return once.unionByName(often.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = contamination.find_passages(_as_rows(docs), items, id_col="row").withColumnRenamed("doc_id", "_row")
    return found.where(F.size("hits") == 0).select(*_columns(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    found = personal.find_personal_data(_as_rows(docs), id_col="row").withColumnRenamed("doc_id", "_row")
    return found.select(*_columns(docs, F.col("masked")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, checked by decoding them again."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the stored documents through all stages; the last stage's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
