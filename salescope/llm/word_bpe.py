"""BPE with word ends: lower-cased words encoded by guessing tokens and checking the guess.

Merging a word pair by pair is slow, and nearly always ends in the tokens that greedy
longest matching finds at once. So the longest matches are proposed and then verified.
A sequence of tokens is what merging gives exactly when it is so for every token alone
and for every two neighbours, that is, when no merge would have crossed the boundary
between them before both were complete. All neighbours of many words are checked
together in arrays; only words that fail are merged pair by pair.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.texts import few_tokens as _few_tokens
from salescope.llm.texts import portions

IDS = pa.list_(pa.int32())

#: The vocabulary writes a token that ends a word with this suffix.
WORD_END = "</w>"
#: Stands for the suffix while a word is matched; never one of the characters that stand for bytes.
_END = "\n"

#: White space as Unicode defines it: without the information separators that Python adds.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")

NO_MERGE = np.int64(1) << 40
#: Longer words are merged one by one.
SHORT = 40
#: New words encoded together; their arrays are larger than what is kept of them.
AT_ONCE = 20_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of a vocabulary file, with the arrays that the checks need."""

    def __init__(self, file: bytes) -> None:
        content = json.loads(file)
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.tokens: list[str | None] = [None] * size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        merged = lambda token: token.removesuffix(WORD_END) + _END if token.endswith(WORD_END) and token != WORD_END else token
        self.ids = {merged(token): i for token, i in ids.items()}
        self.longest = max(map(len, self.ids))
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.split_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        left, right = (np.array([ids[p[side]] for p in pairs], np.int64) for side in (0, 1))
        self.made = made = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        self.size = size
        #: Rank of the merge that makes each token, and the two tokens that it joins; -1 for single letters.
        self.rank, self.left, self.right = (np.full(size, -1, np.int64) for _ in range(3))
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        keys = left * size + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        # A token is reached by merging if both its parts are and nothing crosses between them first.
        whole = ~self.crossed(left, right, 2 * np.arange(len(made)))
        self.reached = np.ones(size, bool)
        for token, a, b, ok in zip(made.tolist(), left.tolist(), right.tolist(), whole.tolist()):
            self.reached[token] = ok and self.reached[a] and self.reached[b]

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def crossed(self, a: np.ndarray, b: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether a merge joins the end of ``a`` with the start of ``b`` before both are complete.

        Goes back in time, undoing the later merge of the two tokens in turn, and looks at
        what then stands on both sides of the boundary. ``before`` is twice the rank
        from which merges no longer matter. Of equal merges the one further left comes
        first, so a merge of ``b`` still loses against a crossing one of its own rank.
        """
        broken = np.zeros(len(a), bool)
        open_pairs = np.arange(len(a))
        while len(open_pairs):
            now = 2 * self._ranks_of(a, b) < before
            broken[open_pairs[now]] = True
            rank_a, rank_b = self.rank[a], self.rank[b]
            on = ~now & (np.maximum(rank_a, rank_b) >= 0)
            open_pairs, a, b, rank_a, rank_b = open_pairs[on], a[on], b[on], rank_a[on], rank_b[on]
            undo_b = rank_b >= rank_a
            before = np.where(undo_b, 2 * rank_b + 1, 2 * rank_a)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return broken

    def propose(self, word: str) -> list[int]:
        """Greedy longest matches; the end mark always goes with the letter before it."""
        found, at, stop = [], 0, len(word)
        while at < stop:
            end = min(stop, at + self.longest)
            while end == stop - 1 or word[at:end] not in self.ids:
                end -= 1
            found.append(self.ids[word[at:end]])
            at = end
        return found

    def merge(self, word: str) -> list[int]:
        """Tokens by merging the pair of lowest rank, the leftmost of equal ones, until none is left."""
        tokens = [self.ids[c] for c in word[:-2]] + [self.ids[word[-2:]]]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                pair = tokens[i], tokens[after[i]]
                if pair in self.merges:
                    rank, made = self.merges[pair]
                    heapq.heappush(waiting, (rank, i, *pair, made))

        for i in range(len(tokens)):
            offer(i)
        while waiting:
            _, i, a, b, made = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [t for t in tokens if t >= 0]

    def merge_short(self, words: list[str]) -> list[list[int]]:
        """What ``merge`` gives for each of many short words, one merge in every word at a time."""
        tokens = np.array([t for word in words for t in (*map(self.ids.__getitem__, word[:-2]), self.ids[word[-2:]])], np.int64)
        word_of = np.repeat(np.arange(len(words)), [len(word) - 1 for word in words])
        found: list[list[int]] = [[]] * len(words)
        while len(tokens):
            inside = np.append(word_of[:-1] == word_of[1:], False)
            ranks = np.where(inside, self._ranks_of(tokens, np.append(tokens[1:], 0)), NO_MERGE)
            starts = np.flatnonzero(np.append(True, word_of[:-1] != word_of[1:]))
            sizes = np.diff(np.append(starts, len(tokens)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_MERGE
            for start, size in zip(starts[done].tolist(), sizes[done].tolist()):
                found[word_of[start]] = tokens[start : start + size].tolist()
            best = np.flatnonzero(ranks == np.where(done, -1, lowest).repeat(sizes))
            best = best[np.append(True, word_of[best][1:] != word_of[best][:-1])] if len(best) else best
            tokens[best] = self.made[ranks[best]]
            stay = ~done.repeat(sizes)
            stay[best + 1] = False
            tokens, word_of = tokens[stay], word_of[stay]
        return found

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Tokens of each distinct word."""
        words = list(words)
        if not words:
            return {}
        spelled = ["".join(map(self.letters.__getitem__, word.encode())) + _END for word in words]
        proposed = [self.propose(s) for s in spelled]
        flat = np.array([t for tokens in proposed for t in tokens], np.int64)
        of_word = np.repeat(np.arange(len(words)), [len(tokens) for tokens in proposed])
        inside = np.flatnonzero(of_word[:-1] == of_word[1:])
        wrong = inside[self.crossed(flat[inside], flat[inside + 1], np.full(len(inside), 2 * NO_MERGE))]
        failing = np.unique(np.concatenate([of_word[wrong], of_word[~self.reached[flat]]])).tolist()
        short = [i for i in failing if len(spelled[i]) <= SHORT]
        for i, tokens in zip(short, self.merge_short([spelled[i] for i in short])):
            proposed[i] = tokens
        for i in failing:
            if len(spelled[i]) > SHORT:
                proposed[i] = self.merge(spelled[i])
        return dict(zip(words, map(tuple, proposed)))


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> Vocabulary:
    return Vocabulary(file)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file (JSON with tokens, merges and special tokens), as shipped to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def words_of(text: str) -> list[str]:
    """Composed, lower-cased words, endings such as 's, single digits, and runs of other signs.

    What counts as a letter follows the Unicode version of the installed ``regex``.
    """
    # A sigma at the end of a word gets no form of its own.
    return _WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", remembered: int = 300_000) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids array<int>``, one row per input row.

    Special tokens are recognised where a text spells them out and never added. A null
    or empty text, or one of white space alone, has no ids; an empty table gives an empty
    table. A task keeps the tokens of about ``remembered`` words in memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one file of a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(shared.value)
        packed = lambda tokens: np.array(tokens, np.int32).tobytes()
        known: dict[str, bytes] = {}  # a quarter of the memory that tuples of numbers take
        for batch in portions(batches, limit=2 << 20):
            texts = []
            for text in batch.column(1).to_pylist():
                at, parts = 0, []
                for m in v.split_special.finditer(text) if any(token in text for token in v.special) else ():
                    parts += [words_of(text[at : m.start()]), packed([v.special[m[0]]])]
                    at = m.end()
                texts.append([*parts, words_of(text[at:] if at else text)])
            if len(known) > remembered:
                known.clear()
            new = list(set().union(*(words for parts in texts for words in parts if isinstance(words, list))) - known.keys())
            for start in range(0, len(new), AT_ONCE):
                known.update((word, packed(tokens)) for word, tokens in v.encode_words(new[start : start + AT_ONCE]).items())
            ids = [b"".join(words if isinstance(words, bytes) else b"".join(map(known.__getitem__, words)) for words in parts) for parts in texts]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["doc_id", "ids"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The tokens of every row as text: ``doc_id``, ``ids`` and ``decoded``.

    The vocabulary names no decoder, so tokens are written as they are stored, with one
    space between them: letters stand for bytes, and word ends keep their suffix. Ids
    that the vocabulary lacks are left out; null ids give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(_vocabulary(shared.value).tokens, pa.string())
        for batch in _few_tokens(batches):
            ids = batch.column(1)
            flat = ids.flatten()
            flat = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(tokens))), flat, None)
            texts = tokens.take(flat)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
            missing = np.concatenate([[0], np.cumsum(texts.is_null().to_numpy(zero_copy_only=False))])
            lists = pa.ListArray.from_arrays(pa.array(ends - missing[ends], pa.int32()), texts.drop_null())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pc.binary_join(lists, " ")], names=["doc_id", "ids", "decoded"])

    rows = encoded.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(run, f"doc_id {encoded.schema[id_col].dataType.simpleString()}, ids array<int>, decoded string")


def encoded_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Per document: number of tokens, and digests of the ids and of the decoded text."""
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
