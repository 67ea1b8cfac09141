"""Helpers shared by the operators on texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: what separates words in every operator that speaks of words.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Lower-cases A-Z and leaves every other byte, so it works on UTF-8 bytes.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The id column as ``doc_id`` and the text as UTF-8 bytes, then ``more`` columns; a missing text is empty."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string").cast("binary"), F.lit(b"")).alias("text"),
        *more,
    )


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text.

    A text longer than the limit gets a batch of its own, so memory follows the
    longest text and not the number of rows that Spark puts into a batch.
    """
    for batch in batches:
        start = size = 0
        values = batch.column(batch.schema.get_field_index(column))
        for row, text in enumerate(values):
            length = len(text.as_buffer()) if text.is_valid else 0
            if size and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)


def few_tokens(batches: Iterator[pa.RecordBatch], limit: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut batches of ids so that each holds about ``limit`` tokens, or one longer row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // limit)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)
