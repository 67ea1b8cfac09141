"""Token counts and byte-level BPE against plain implementations."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from salescope.llm import bpe, wordpiece

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [None, "", " ", "\n\n a\n\n\nb  c", "it's  we'll\t12345 ??!!", "naïve 中文字 \U0001f600\x1c\x85 x", "a" * 9000, " " * 5000 + "x", "same", "same"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["the ", "and", "'s", "\n", "  ", "\n \n", "été", " 42", "!?", "\t", " word", "ß", "."]
    return [*ODD_TEXTS, *("".join(rng.choices(parts, k=rng.randint(1, 3000))) for _ in range(20))]


def frame(spark, texts):
    rows = [(i if i else None, t, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_stitched_encoding_equals_the_tokenizer(spark, texts):
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    encoding: tiktoken.Encoding = bpe._encoding(ranks)
    encoded = bpe.encode(frame(spark, texts), ranks, chunk_chars=700, overlap_chars=60)
    rows = {r.doc_id: r for r in bpe.decode(encoded, ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert list(rows[i or None].ids) == encoding.encode_ordinary(text or ""), i
        assert bytes(rows[i or None].decoded) == (text or "").encode()


def test_digests_of_tokens_and_decoded_bytes(spark):
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    encoding: tiktoken.Encoding = bpe._encoding(ranks)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    rows = {r.doc_id: tuple(r)[1:] for r in bpe.encoded_digests(spark, frame(spark, ODD_TEXTS), ranks).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = encoding.encode_ordinary(text or "")
        assert rows[i or None] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode()))


def test_a_large_batch_is_decoded_in_small_ones():
    encoding = bpe._encoding(bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken")))
    texts = [" word" * 150_000, "", " a few words", *[" word" * 150_000] * 6]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(9)), "ids": pa.array(map(encoding.encode_ordinary, texts), bpe.IDS)})
    parts = list(bpe.decoded_batches(iter([batch]), encoding))
    assert [text.decode() for part in parts for text in part.column(2).to_pylist()] == texts
    assert max(len(part.column(1).flatten()) for part in parts) <= 650_000


def test_encoding_an_empty_table(spark):
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    assert bpe.encoded_digests(spark, frame(spark, ["x"]).where(F.lit(False)), ranks).count() == 0


def greedy_count(word: bytes, pieces: set[bytes]) -> int:
    count = at = 0
    while at < len(word):
        at += next((n for n in range(len(word) - at, 1, -1) if word[at : at + n] in pieces), 1)
        count += 1
    return count


def test_token_counts_equal_greedy_matching(spark, texts):
    pieces = wordpiece.read_pieces(os.path.join(FOLDER, "piece_bpe_32k.model"))
    known = set(pieces)
    rows = {r.doc_id: r for r in wordpiece.token_counts(frame(spark, texts), pieces).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = sum(greedy_count(wordpiece.WORD_START + w, known) for w in words if len(w) < 5000)
        if all(len(w) < 5000 for w in words):
            assert (rows[i or None].n_words, rows[i or None].n_tokens) == (len(words), expected)


def test_links_pop_several_pieces_at_once():
    automaton = wordpiece.LongestMatch((b"abcd", b"ab", b"bc", b"cde", b"abcdefgh"))
    words = [b"abcdefgh", b"abcdefg", b"abcde", b"abcab", b"", b"zz"]
    known = {b"abcd", b"ab", b"bc", b"cde", b"abcdefgh"}
    assert automaton.lengths(words).tolist() == [greedy_count(w, known) for w in words]
