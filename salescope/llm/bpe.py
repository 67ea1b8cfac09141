"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A text is cut into chunks that overlap. The chunks are dealt out to all tasks and
pre-tokenised there on their own, each from an arbitrary start. Pre-tokenisation
has no memory: once two runs over the same text share one boundary they agree
from there on. So two neighbouring chunks are joined at the first boundary that
both found in their overlap, and each piece between two joints is then encoded by
itself. Most texts are shorter than a chunk and are one piece; they stay in the
task that read them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.texts import few_tokens, portions

#: The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)

IDS = pa.list_(pa.int32())


def read_ranks(path: str) -> bytes:
    """A rank file (base64 token, space, rank on each line), as shipped to the tasks."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def safe_boundaries(text: str, start: int, end: int) -> list[int]:
    """Starts of pre-tokens in ``[start, end)`` at which ``text`` may be cut.

    The pattern looks ahead only after white space, so a cut behind any other
    character leaves the pre-tokens on both sides as they are.
    """
    return [m.start() for m in _SPLIT.finditer(text) if start <= m.start() < end and m.start() and not text[m.start() - 1].isspace()]


def stitch(chunks: list[tuple[int, str, list[int], list[int]]]) -> list[str]:
    """Join neighbouring chunks where their boundaries first agree; returns the pieces.

    ``chunks`` holds (offset, text, boundaries in the head, boundaries in the tail)
    in order of offset, boundaries counted from the start of the document. When two
    neighbours share no boundary, as inside one enormous word, nothing after them
    is known to be in step and the text stays one piece.
    """
    cuts = [0]
    for (_, _, _, tail), (_, _, head, _) in zip(chunks, chunks[1:]):
        common = set(head).intersection(tail)
        if not common:
            cuts = [0]
            break
        cuts.append(min(common))
    if len(cuts) == len(chunks):
        ends = [*cuts[1:], chunks[-1][0] + len(chunks[-1][1])]
        return [text[a - offset : b - offset] for (offset, text, _, _), a, b in zip(chunks, cuts, ends)]
    starts = [offset for offset, *_ in chunks[1:]]
    return ["".join(text[: b - offset] for (offset, text, _, _), b in zip(chunks, [*starts, chunks[-1][0] + len(chunks[-1][1])]))]


def encode(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 2_048,
) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids array<int>``, one row per input row.

    A null or empty text has no ids; rows that repeat an id are encoded each by
    itself; a null id stays null; an empty table gives an empty result. The ids are
    those of the published tokenizer without special tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary file: of fixed size
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk_chars

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in portions(batches):
            yield _ids_batch(batch.column(0), [_packed(encoding, text) for text in batch.column(1).to_pylist()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            for row, doc_id, text in zip(batch.column(2).to_pylist(), batch.column(0), batch.column(1).to_pylist()):
                for offset in range(0, max(1, len(text) - overlap_chars), chunk_chars):
                    last = offset + chunk_chars >= len(text) - overlap_chars
                    chunk = text[offset:] if last else text[offset : offset + chunk_chars + overlap_chars]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), pa.array([doc_id.as_py()], batch.column(0).type), pa.array([offset]), pa.array([chunk], pa.string())],
                        names=["row", "doc_id", "offset", "text"],
                    )

    def pre_tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            heads, tails = [], []
            for offset, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                found = safe_boundaries(text, 0, len(text))
                heads.append([offset + b for b in found if b < overlap_chars])
                tails.append([offset + b for b in found if b >= chunk_chars])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                names=["row", "doc_id", "offset", "text", "head", "tail"],
            )

    def encode_stitched(document: pa.Table) -> pa.Table:
        chunks = sorted(zip(*(document.column(name).to_pylist() for name in ("offset", "text", "head", "tail"))))
        encoding = _encoding(shared.value)
        ids = np.concatenate([_packed(encoding, piece) for piece in stitch(chunks)])
        return pa.Table.from_batches([_ids_batch(document.column("doc_id").combine_chunks().slice(0, 1), [ids])])

    schema = f"doc_id {id_type}, ids array<int>"
    short = texts.where(~is_long).mapInArrow(encode_whole, schema)
    chunks = (
        texts.where(is_long)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, f"row long, doc_id {id_type}, offset long, text string")
        .repartition("row", "offset")
        .mapInArrow(pre_tokenise, f"row long, doc_id {id_type}, offset long, text string, head array<long>, tail array<long>")
    )
    return short.unionByName(chunks.groupBy("row").applyInArrow(encode_stitched, schema))


def _packed(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids in a ninth of the memory that a list of numbers takes."""
    return np.array(encoding.encode_ordinary(text), np.int32)


def _ids_batch(doc_ids: pa.Array, ids: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=["doc_id", "ids"])


def decoded_batches(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding) -> Iterator[pa.RecordBatch]:
    """Ids and their bytes in small batches, however many rows Spark puts into one."""
    for batch in few_tokens(batches):
        texts = [encoding.decode_bytes(ids) if ids else b"" for ids in (row.as_py() for row in batch.column(1))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes that token ids stand for: ``doc_id``, ``ids`` and ``decoded binary``.

    The bytes of all tokens are joined before anyone reads them as text, because a
    token may end inside a character. Null ids decode to nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    id_type = encoded.schema[id_col].dataType.simpleString()

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decoded_batches(batches, _encoding(shared.value))

    rows = encoded.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(join_bytes, f"doc_id {id_type}, ids array<int>, decoded binary")


def encoded_digests(spark: SparkSession, docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode ``docs``: per document the number of tokens and digests of both results."""
    both = decode(encode(docs, ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
