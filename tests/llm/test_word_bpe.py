"""BPE with word ends against the tokenizers library, and against merging alone."""

from __future__ import annotations

import hashlib
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import word_bpe

ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "Hello WÖRLD's 1234 ΑΣ İ ſ é",
    "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|> </w>",
    "a b\x85c\x1cd e\x00f",
    "it'LL we've '' 's's ''''s",
    "中文字 \U0001f600\U0001f600 naïve ½²",
    "a" * 9000,
    "ha" * 3000 + "!" * 2000,
    "same text",
    "same text",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeinorst" if rng.random() < 0.5 else "abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(1, 16)))
    return [*ODD_TEXTS, *(" ".join(word() for _ in range(rng.randint(1, 2000))) for _ in range(20))]


def frame(spark, texts):
    rows = [(i if i else None, t, "n", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, decoded string, ids string").repartition(3)


def test_ids_and_decoded_text_equal_the_tokenizer(spark, path, texts):
    tokenizer = Tokenizer.from_file(path)
    vocabulary = word_bpe.read_vocabulary(path)
    rows = {r.doc_id: r for r in word_bpe.decode(word_bpe.encode(frame(spark, texts), vocabulary, remembered=50), vocabulary).collect()}
    digests = {r.doc_id: r for r in word_bpe.encoded_digests(frame(spark, texts), vocabulary).collect()}
    assert len(rows) == len(digests) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (rows[i or None].ids, rows[i or None].decoded) == (ids, decoded), text
        assert tuple(digests[i or None])[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded))


def test_checked_guesses_equal_merging(path):
    vocabulary = word_bpe.Vocabulary(word_bpe.read_vocabulary(path))
    rng = random.Random(6)
    words = {"".join(rng.choices("aaehinst"[: rng.randint(1, 8)], k=rng.randint(1, 20))) for _ in range(5000)}
    found = vocabulary.encode_words(words)
    guessed = 0
    for word in words:
        assert list(found[word]) == vocabulary.merge(word + "\n")
        guessed += list(found[word]) == vocabulary.propose(word + "\n")
    assert 0 < guessed < len(words)


def test_ids_outside_the_vocabulary_and_empty_tables(spark, path):
    vocabulary = word_bpe.read_vocabulary(path)
    rows = spark.createDataFrame([(1, [320, 99999, -1, 321]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.decoded for r in word_bpe.decode(rows, vocabulary).collect()} == {1: "a</w> b</w>", 2: "", 3: ""}
    assert word_bpe.encoded_digests(frame(spark, ["x"]).where(F.lit(False)), vocabulary).count() == 0


def test_batches_are_cut_by_their_tokens():
    rows = [[1, 2, 3], None, [4] * 9, [], [5], [6, 7]]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(rows, word_bpe.IDS)], names=["doc_id", "ids"])
    parts = [part.column(1).to_pylist() for part in word_bpe._few_tokens([batch, batch.slice(0, 0)], limit=4)]
    assert parts == [rows[:2], rows[2:], []]
