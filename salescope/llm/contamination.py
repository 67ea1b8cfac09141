"""Benchmark decontamination: find passages of test items inside documents.

Wu and Manber's search for many patterns at once, with words as its letters. The
patterns are all windows of ten words of the test items. A table says for each
pair of words how far the search may jump ahead because no window can end sooner;
only where a window may end is the bucket of windows with that ending looked up
and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.texts import LOWER, keyed_texts, portions

#: Letters, digits and everything beyond ASCII make words; other bytes separate them.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in LOWER)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class WindowSearch:
    """Shift tables and buckets of the windows of ``items``, one pair per window length."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        self.tables: dict[int, tuple[dict, dict]] = {}
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            length = min(window, len(words))
            shifts, buckets = self.tables.setdefault(length, ({}, {}))
            block = min(2, length)
            for end in range(block - 1, len(words)):
                ending = tuple(words[end - block + 1 : end + 1])
                left = max(0, length - 1 - end)
                shifts[ending] = min(left, shifts.get(ending, left))
                if not left:
                    buckets.setdefault(ending, {}).setdefault(tuple(words[end - length + 1 : end + 1]), set()).add(item_id)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Occurrences as (first word, end) in no order, and the ids of the items they are from."""
        spans, items = [], set()
        for length, (shifts, buckets) in self.tables.items():
            block = min(2, length)
            far, end = length - block + 1, length
            while end <= len(words):
                ending = tuple(words[end - block : end])
                shift = shifts.get(ending, far)
                if shift:
                    end += shift
                    continue
                found = buckets[ending].get(tuple(words[end - length : end]))
                if found:
                    spans.append((end - length, end))
                    items |= found
                end += 1
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The test items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], bytes(row[1])))
        size += len(row[1]) + 50
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a test item.

    Returns ``doc_id``, ``n_words``, ``hits`` (merged runs of words inside any
    occurrence, as first word and end) and ``item_ids`` (distinct, sorted as text),
    one row per input row. An item with fewer words is one window; an item or
    document without words matches nothing. A null text has no words. A match of an
    item without id counts as a hit but names no item.

    The items are searched for in blocks of at most ``block_bytes`` (plus one item),
    each sent to all tasks; every document passes through all blocks in turn.
    """
    sc = docs.sparkSession.sparkContext
    item_rows = keyed_texts(items, item_id_col, item_text_col).select(F.col("doc_id").cast("string"), "text")
    blocks = [sc.broadcast(block) for block in _blocks(item_rows, block_bytes)] or [sc.broadcast([])]
    id_type = docs.schema[id_col].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def search(block, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows = WindowSearch(block.value, window)
            for batch in portions(batches):
                counts, hits, names = [], [], []
                for text, spans, known in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                    words = words_of(text)
                    found, item_ids = windows.find(words)
                    counts.append(len(words))
                    hits.append([{"first": a, "end": b} for a, b in merged([*found, *((s["first"], s["end"]) for s in spans)])])
                    names.append(sorted({*known, *(i for i in item_ids if i is not None)}))
                columns = {"doc_id": batch.column(0)} | ({"n_words": pa.array(counts, pa.int64())} if last else {"text": batch.column(1)})
                columns |= {"hits": pa.array(hits, spans_type), "item_ids": pa.array(names, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

        return run

    rows = keyed_texts(docs, id_col, text_col).select(
        "doc_id", "text", F.array().cast("array<struct<first:int,end:int>>").alias("hits"), F.array().cast("array<string>").alias("item_ids")
    )
    for block in blocks:
        last = block is blocks[-1]
        body = "n_words long" if last else "text binary"
        rows = rows.mapInArrow(search(block, last), f"doc_id {id_type}, {body}, hits array<struct<first:int,end:int>>, item_ids array<string>")
    return rows


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words inside passages of test items, those items, and the verdict."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
