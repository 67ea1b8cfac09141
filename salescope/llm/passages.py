"""Removal of passages that occur more than once, exact to the byte, with suffix arrays.

A text has a suffix at every byte, far too many to sort all of them together. But two
equal passages of 200 bytes also agree on their smallest hash of 75 bytes, the anchor,
so suffixes are gathered by anchor: each text is cut into runs of neighbouring starts
that have the same anchor. A run whose anchor occurs nowhere else repeats nothing. Runs
that are equal in full repeat each other. What is left are the edges of copies, where
texts agree in part; these go to shards whose suffixes are sorted by induction, and a
start repeats when it shares 200 bytes with its neighbour in that order.

A passage that very many texts share, each with other text around it, gives one anchor
very many such edges. They don't fit in one shard, so their starts are counted by the hash
of their 200 bytes instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.contamination import merged
from salescope.llm.shingles import run_hashes, window_hashes
from salescope.llm.suffixes import common_prefixes, suffix_array
from salescope.llm.texts import keyed_texts, portions
from salescope.sources.storage import checkpoint_root

ANCHOR = 75

#: What is known of a run before suffixes are sorted.
REPEATED, REPEATED_AND_COMPARED, UNDECIDED = 0, 1, 2


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts with one anchor: anchors, hashes of the runs' bytes, first starts, and
    whether the anchor occurs again within reach, so that a run may repeat itself."""
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.int32), none.astype(bool)
    hashes, sums = window_hashes(np.frombuffer(text, np.uint8), ANCHOR)
    width = length - ANCHOR + 1
    smallest = _sliding(hashes, width, np.minimum)
    first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    ends = np.append(first[1:], len(smallest)) + length - 1
    edge = np.zeros(width - 1, np.uint64)
    is_anchor = _sliding(np.concatenate((edge, smallest, edge)), width, np.maximum) == hashes
    anchors = hashes[is_anchor]
    again = np.isin(smallest[first], anchors[1:][anchors[1:] == anchors[:-1]])
    return smallest[first].astype(np.int64), run_hashes(sums, first, ends).astype(np.int64), first.astype(np.int32), again


def repeated_starts(fragments: list[bytes], length: int) -> list[np.ndarray]:
    """For each fragment, which starts begin ``length`` bytes that some fragment holds at another start."""
    # A zero between fragments keeps common prefixes inside them.
    letters = np.concatenate([x for f in fragments for x in (np.frombuffer(f, np.uint8).astype(np.int32) + 1, np.zeros(1, np.int32))])
    order = suffix_array(letters)
    ends = np.cumsum([len(f) + 1 for f in fragments]) - length
    firsts = np.cumsum([0, *(len(f) + 1 for f in fragments[:-1])])
    starts = np.concatenate([np.arange(a, b) for a, b in zip(firsts, ends)])
    text = letters.astype(">u2").tobytes().decode("utf-16-be")
    alike = starts[common_prefixes(text, order, length, starts) >= length]
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    repeated = np.zeros(len(letters), bool)
    repeated[alike] = repeated[order[rank[alike] - 1]] = True
    return [repeated[a:b] for a, b in zip(firsts, ends)]


def _spans(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return keyed_texts(docs, id_col, text_col).withColumn("key", F.unhex(F.md5("text")))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Every text without the bytes that lie in a passage found more than once.

    A passage is ``length`` bytes of the text as UTF-8 that also start at any other place
    of the table, the same text included; passages may overlap, all copies go, and
    nothing is matched across the end of a text. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept binary``, one row per
    input row. A null text is empty, and a repeated row is a copy like any other. What
    is kept may end inside a character.
    """
    rest = texts_with_repeats(docs, id_col, text_col, length)
    texts = _keyed(docs, id_col, text_col).withColumn("n_bytes", F.length("text").cast("long"))
    return texts.join(rest, "key", "left").select("doc_id", "n_bytes", *_counts(), F.coalesce("rest", "text").alias("kept"))


def repeated_passage_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs of them, and a digest of what is left."""
    digest = lambda c: F.sha2(F.col(c), 256)
    rest = texts_with_repeats(docs).withColumn("rest", digest("rest"))
    texts = _keyed(docs, "doc_id", "text").select("doc_id", "key", F.length("text").cast("long").alias("n_bytes"), digest("text").alias("whole"))
    return texts.join(rest, "key", "left").select("doc_id", "n_bytes", *_counts(), F.coalesce("rest", "whole").alias("kept_sha256"))


def _counts() -> list[F.Column]:
    return [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")]


def texts_with_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, shard_runs: int = 2_000, common_runs: int = 8_000) -> DataFrame:
    """One row for each different text that may hold repeated passages.

    Columns: ``key`` (MD5 of the text), ``n_removed``, ``n_spans`` and ``rest``, the
    bytes that are left. Texts that are not listed repeat nothing. ``shard_runs`` runs
    of starts, each a few hundred bytes, are sorted together on average; an anchor of more
    than ``common_runs`` runs has its starts counted by hash.
    """
    checkpoint_root(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = _keyed(docs, id_col, text_col)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            runs = [anchored_runs(text, length) for text in batch.column(1).to_pylist()]
            ends = pa.array(np.cumsum([0, *(len(r[0]) for r in runs)], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(column))) for column in zip(*runs)]
            sizes = pa.array([len(text.as_buffer()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sizes, *lists], names=["doc_id", "key", "n_bytes", "anchors", "digests", "firsts", "again"])

    sampled = texts.mapInArrow(
        sample, f"doc_id {id_type}, key binary, n_bytes long, anchors array<long>, digests array<long>, firsts array<int>, again array<boolean>"
    ).checkpoint()
    runs = sampled.select("key", F.explode(F.arrays_zip("anchors", "digests", "firsts", "again")).alias("r")).select(
        "key", F.col("r.anchors").alias("anchor"), F.col("r.digests").alias("digest"), F.col("r.firsts").alias("first"), F.col("r.again").alias("again")
    )
    met = (
        runs.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("again").alias("again"))
        .where("n > 1 or again")
        .select("anchor", (F.col("again") | (F.col("low") != F.col("high"))).alias("mixed"), (F.col("n") > common_runs).alias("common"))
    )
    # Only mixed runs are compared any further, so only they keep their anchor and digest.
    # Copies of a whole text count here and are then one text.
    candidates = (
        runs.join(met, "anchor")
        .select("key", "first", *(F.when(F.col("mixed"), F.col(c)).alias(c) for c in ("anchor", "digest")), "mixed", "common")
        .groupBy("key", "first")
        .agg(*(F.first(c).alias(c) for c in ("anchor", "digest", "mixed", "common")), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    mixed = candidates.where("mixed")
    equal = mixed.groupBy("anchor", "digest").agg(F.sum("copies").alias("n"), F.min(F.struct("key", "first")).alias("one"))
    is_one = (F.col("one.key") == F.col("key")) & (F.col("one.first") == F.col("first"))
    state = F.when(F.col("n") == 1, UNDECIDED).when(is_one, REPEATED_AND_COMPARED).otherwise(REPEATED)
    shard_key = F.when((F.col("state") != REPEATED) & ~F.col("common"), F.col("anchor"))
    known = candidates.where("not mixed").select("key", "first", F.lit(None).cast("long").alias("anchor"), F.lit(REPEATED).alias("state")).unionByName(
        mixed.join(equal, ["anchor", "digest"]).withColumn("state", state).select("key", "first", shard_key.alias("anchor"), "state")
    )
    of_text = known.groupBy("key").agg(F.collect_list(F.struct("first", "anchor", "state")).alias("runs"))
    owners = sampled.groupBy("key").agg(F.min("doc_id").alias("owner"), F.first("firsts").alias("firsts"))
    affected = (
        texts.join(of_text.join(owners, "key"), "key")
        .where(F.col("doc_id").eqNullSafe(F.col("owner")))
        .select("key", "text", "runs", "firsts")
        .checkpoint()
    )

    def ends_of(firsts: list[int], size: int) -> dict[int, int]:
        return dict(zip(firsts, [*firsts[1:], size - length + 1]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, limit=1 << 20):
            rows = []
            for key, text, found, firsts in zip(*(c.to_pylist() for c in batch.columns)):
                end = ends_of(firsts, len(text))
                rows += [(key, r["first"], r["anchor"], text[r["first"] : end[r["first"]] + length - 1]) for r in found if r["anchor"] is not None]
            keys, starts, anchors, fragments = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(starts, pa.int32()), pa.array(anchors, pa.int64()), pa.array(fragments, pa.binary())],
                names=["key", "first", "anchor", "fragment"],
            )

    def sort_shard(shard: pa.Table) -> pa.Table:
        places = dict(zip(zip(shard.column("key").to_pylist(), shard.column("first").to_pylist()), shard.column("fragment").to_pylist()))
        found = repeated_starts(list(places.values()), length)
        rows = [(key, first + a, first + b) for (key, first), flags in zip(places, found) for a, b in _spans(flags)]
        keys, starts, ends = zip(*rows) if rows else ((), (), ())
        return pa.table({"key": pa.array(keys, pa.binary()), "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})

    def hash_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keys, starts, digests = [], [], []
            for key, text, found, firsts in zip(*(c.to_pylist() for c in batch.columns)):
                end = ends_of(firsts, len(text))
                for first in (r["first"] for r in found):
                    keys.append(key)
                    starts.append(first)
                    digests.append(window_hashes(np.frombuffer(text[first : end[first] + length - 1], np.uint8), length)[0].astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(starts, pa.int32()), pa.array(digests, pa.list_(pa.int64()))], names=["key", "first", "digests"])

    n_mixed, any_common = mixed.agg(F.count(F.lit(1)), F.coalesce(F.max("common"), F.lit(False))).first()
    spans = (
        affected.mapInArrow(cut, "key binary, first int, anchor long, fragment binary")
        .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(max(1, n_mixed // shard_runs))))
        .applyInArrow(sort_shard, "key binary, start int, end int")
    )
    if any_common:
        common = F.filter("runs", lambda r: r["anchor"].isNull() & (r["state"] != REPEATED))
        hashed = affected.withColumn("runs", common).where(F.size("runs") > 0).mapInArrow(hash_starts, "key binary, first int, digests array<long>").checkpoint()
        starts = hashed.select("key", "first", F.posexplode("digests").alias("at", "digest")).select("key", (F.col("first") + F.col("at")).alias("start"), "digest")
        repeated = starts.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        spans = spans.unionByName(starts.join(repeated, "digest", "left_semi").select("key", "start", (F.col("start") + 1).alias("end")))
    sorted_spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            removed, counts, kept = [], [], []
            for text, found, firsts, spans in zip(*(c.to_pylist() for c in batch.columns[1:])):
                end = ends_of(firsts, len(text))
                starts = [(r["first"], end[r["first"]]) for r in found if r["state"] != UNDECIDED] + [(s["start"], s["end"]) for s in spans or ()]
                gone = merged([(a, b + length - 1) for a, b in starts])
                removed.append(sum(b - a for a, b in gone))
                counts.append(len(gone))
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(b for _, b in gone)], [*(a for a, _ in gone), len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())], names=["key", "n_removed", "n_spans", "rest"]
            )

    schema = "key binary, n_removed long, n_spans long, rest binary"
    return affected.join(sorted_spans, "key", "left").select(*affected.columns, "spans").mapInArrow(remove, schema).dropDuplicates(["key"])
