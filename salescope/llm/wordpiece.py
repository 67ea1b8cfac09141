"""Token counts by greedy longest match, in time linear in the text.

The pieces of a vocabulary form a trie over bytes. Where a plain greedy matcher
would step back to the end of the last whole piece, each node of the trie links to
the node that stands for what is left once the finished pieces are popped, and
knows how many pieces that pops. Following links and adding up their counts gives
the number of tokens without ever building a piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from salescope.llm.texts import keyed_texts, portions

#: Marks the start of a word in the pieces of the vocabulary.
WORD_START = "▁".encode()


def read_pieces(path: str) -> tuple[bytes, ...]:
    """The text pieces of a sentencepiece model; control, unknown and byte pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    return tuple(model.id_to_piece(i).encode() for i in ids)


class LongestMatch:
    """The automaton: for each node and byte the next node and the pieces popped on the way."""

    def __init__(self, pieces: tuple[bytes, ...]) -> None:
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        # Every single byte is a piece, so a character outside the vocabulary costs its bytes.
        for piece in [*(bytes([b]) for b in range(256)), *pieces]:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = bool(node)
        size = len(children)
        self.next_node = np.zeros((size, 256), np.int32)
        self.popped = np.zeros((size, 256), np.int16)
        self.popped_at_end = np.zeros(size, np.int32)
        link, pops = [0] * size, [0] * size
        level = [0]
        while level:
            below = []
            for node in level:
                if node:
                    self.next_node[node] = self.next_node[link[node]]
                    self.popped[node] = self.popped[link[node]] + pops[node]
                    self.popped_at_end[node] = self.popped_at_end[link[node]] + pops[node]
                for byte, child in children[node].items():
                    if is_piece[child]:
                        link[child], pops[child] = 0, 1
                    else:
                        link[child] = int(self.next_node[link[node], byte])
                        pops[child] = pops[node] + int(self.popped[link[node], byte])
                    below.append(child)
                for byte, child in children[node].items():
                    self.next_node[node, byte] = child
                    self.popped[node, byte] = 0
            level = below

    def lengths(self, words: list[bytes]) -> np.ndarray:
        """Number of pieces of each word, all words stepping through the automaton together."""
        if not words:
            return np.zeros(0, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))[order]
        text = np.frombuffer(b"".join(words), np.uint8)
        running = np.searchsorted(-sizes[order], -np.arange(int(sizes.max())), side="left")
        state, count = np.zeros(len(words), np.int32), np.zeros(len(words), np.int64)
        for step, active in enumerate(running):
            byte = text[starts[:active] + step]
            now = state[:active]
            count[:active] += self.popped[now, byte]
            state[:active] = self.next_node[now, byte]
        result = np.empty_like(count)
        result[order] = count + self.popped_at_end[state]
        return result


@lru_cache(maxsize=1)
def _automaton(pieces: tuple[bytes, ...]) -> LongestMatch:
    return LongestMatch(pieces)


def token_counts(docs: DataFrame, pieces: tuple[bytes, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and greedy pieces of every text: ``doc_id``, ``n_words long``, ``n_tokens long``.

    Words lie between ASCII white space; each begins with the vocabulary's word-start
    mark. A null, empty or blank text has neither words nor tokens. Rows that repeat
    an id are counted each by itself, and a null id stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # the vocabulary: of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in portions(batches):
            texts = [text.split() for text in batch.column(1).to_pylist()]
            distinct = list(set().union(*texts))
            pieces_of = dict(zip(distinct, automaton.lengths([WORD_START + word for word in distinct]).tolist()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.array([sum(map(pieces_of.__getitem__, words)) for words in texts], pa.int64()),
                ],
                names=["doc_id", "n_words", "n_tokens"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return keyed_texts(docs, id_col, text_col).mapInArrow(count, f"doc_id {id_type}, n_words long, n_tokens long")
