"""Language-model scores from a class-based bigram model learned on the corpus itself.

Words are sorted into classes by exchange: each moves to the class whose words follow
the same classes as it does. The commonest words are exchanged one by one until nothing
moves. All others that occur ``FREQUENT`` times or more then join in rounds, in which every
word looks for its best class at once. A text's probability is that of each word's class after the
class of the word before it, times that of the word within its class. Rarer words
make up classes by their form.

A corpus has more words than fit in one place. What each word follows is counted and stored in
Spark; the commonest words with their classes are sent to all tasks, and everything about
the others is joined.

Texts are cut into words once. All passes then read them as numbers, in packets that each
bring the digests of their own words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from salescope.llm.texts import LOWER, keyed_texts, portions
from salescope.sources.storage import checkpoint_root

#: Classes of rarer words: how they end, and whether they are plain ASCII.
FORMS = 6
#: Words that occur this often get a class by exchange.
FREQUENT = 5
END = b""
END_BITS = 7
#: A cell of the context table is one number, with the context in its last bits.
CONTEXT_BITS = 12
#: Bytes of text in a packet; a longer text has one of its own.
PACKET = 32 << 20


def tokens(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end mark."""
    return [*text.translate(LOWER).split(), END]


#: What the last byte of a word says about its form.
_ENDINGS = [1 if b in b".!?" else 2 if b in b",;:" else 0 for b in range(256)]


def form_of(word: bytes) -> int:
    return _ENDINGS[word[-1]] + (0 if word.isascii() else 3)


def keys_of(words: Iterable[bytes]) -> np.ndarray:
    """64-bit digests that stand for words in all tables; the last three bits hold the form, or 7 for the end mark."""
    words = list(words)
    digests = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    return digests & ~7 | np.fromiter((form_of(w) if w else END_BITS for w in words), np.int64, len(words))


def number_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct tokens of ``texts``, and for each token its place among them; the end mark is 0."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words = split.flatten()
    full = pc.binary_length(words).to_numpy() > 0
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[full]
    coded = words.filter(pa.array(full)).dictionary_encode()
    numbers = np.zeros(len(text) + len(texts), np.int32)
    numbers[np.arange(len(text)) + text] = coded.indices.to_numpy() + 1
    _, ends, content = coded.dictionary.buffers()
    content, ends = content.to_pybytes(), np.frombuffer(ends, np.int32)[: len(coded.dictionary) + 1].tolist()
    return keys_of([END, *(content[a:b] for a, b in pairwise(ends))]), numbers


def numbered(texts: DataFrame) -> DataFrame:
    """Packets of texts as numbers: ``doc_id`` of each text, ``held_out``, and what ``number_words`` gives.

    Texts that are held out have packets of their own. A table of packets is returned as it is.
    """
    if "numbers" in texts.columns:
        return texts
    if "held_out" not in texts.columns:
        texts = texts.withColumn("held_out", F.lit(False))

    def packet(parts: list[pa.RecordBatch], held_out: bool) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids, content = (pa.concat_arrays(table[name].chunks) for name in ("doc_id", "text"))
        keys, numbers = number_words(content.cast(pa.binary()))
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
        return pa.RecordBatch.from_arrays([ids, pa.array([held_out]), pa.array([keys.tobytes()]), pa.array([numbers.tobytes()])], names=["doc_id", "held_out", "words", "numbers"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = {False: [], True: []}, {False: 0, True: 0}
        for batch in portions(batches):
            for held_out, parts in waiting.items():
                part = batch.filter(pc.equal(batch.column("held_out"), held_out))
                added = pc.sum(pc.binary_length(part.column("text"))).as_py() or 0
                if parts and size[held_out] + added > PACKET:
                    yield packet(parts, held_out)
                    parts.clear()
                    size[held_out] = 0
                if part.num_rows:
                    parts.append(part)
                    size[held_out] += added
        for held_out, parts in waiting.items():
            if parts:
                yield packet(parts, held_out)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "held_out", "text").mapInArrow(run, f"doc_id array<{id_type}>, held_out boolean, words binary, numbers binary")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and numbers of every packet."""
    for batch in batches:
        for words, numbers in zip(batch.column("words"), batch.column("numbers")):
            yield np.frombuffer(words.as_buffer(), np.int64), np.frombuffer(numbers.as_buffer(), np.int32)


def look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are among the sorted ``known`` ones, and where."""
    at = np.searchsorted(known, keys)
    at[at == len(known)] = 0
    found = known[at] == keys if len(known) else np.zeros(len(keys), bool)
    return found, at[found]


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` in order and how often each occurs; sorts ``values`` in place."""
    values.sort()
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[starts], np.diff(starts, append=len(values))


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 10) -> np.ndarray:
    """Class of each symbol, given how often each follows each; the last symbol keeps a class of its own.

    Starts with symbols dealt out by frequency and moves one symbol at a time to the
    class that raises the likelihood of the class bigrams most.
    """
    size = len(pairs)
    gain = lambda x: x * np.log(np.maximum(x, 1))
    own = np.empty(size, np.int64)
    own[np.argsort(-pairs.sum(axis=0), kind="stable")] = np.arange(size) % (classes - 1)
    own[-1] = classes - 1
    member = np.eye(classes)[own]
    table = member.T @ pairs @ member
    for _ in range(rounds):
        moved = False
        for w in range(size - 1):
            now = own[w]
            self_pairs = pairs[w, w]
            after, before = pairs[w] @ member, pairs[:, w] @ member
            after[now] -= self_pairs
            before[now] -= self_pairs
            table[now] -= after
            table[:, now] -= before
            table[now, now] -= self_pairs
            row, column, diagonal = table.sum(axis=1) + before, table.sum(axis=0) + after, np.diag(table)
            change = (gain(table + after) - gain(table)).sum(axis=1) - (gain(diagonal + after) - gain(diagonal))
            change += (gain(table + before[:, None]) - gain(table)).sum(axis=0) - (gain(diagonal + before) - gain(diagonal))
            change += gain(diagonal + after + before + self_pairs) - gain(diagonal)
            change -= gain(row + after.sum() + self_pairs) - gain(row) + gain(column + before.sum() + self_pairs) - gain(column)
            best = int(np.argmax(change[:-1]))
            if change[best] <= change[now] + 1e-9:
                best = now
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pairs
            if best != now:
                own[w], moved = best, True
                member[w] = np.eye(classes)[best]
        if not moved:
            break
    return own


def best_classes(followed: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class that each word fits best.

    ``followed`` has how often each word (row) follows each context, ``table`` how often each
    context precedes each class. Moving a word raises the likelihood most where
    the class makes the contexts of the word most probable.
    """
    smooth = table + 0.1
    return (followed @ np.log(smooth / smooth.sum(axis=0))).argmax(axis=1)


def count_words(texts: DataFrame) -> DataFrame:
    """``key`` and ``n`` for every distinct word of ``texts``, the end mark included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, numbers in unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(numbers, minlength=len(keys)))], names=["key", "n"])

    return numbered(texts).select("words", "numbers").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def context_by_form(keys: np.ndarray, contexts: int) -> np.ndarray:
    """The contexts of words that have no class: their forms, or the start of a text after an end mark."""
    return contexts - 1 - FORMS + np.minimum(keys & 7, FORMS)


def count_contexts(texts: DataFrame, context_of: dict[int, int], contexts: int, only: Iterable[int] | None = None) -> DataFrame:
    """What each word follows: ``key`` and ``cells``, for each context how often, packed as numbers.

    The context is that of the word before it in ``context_of``, or one for its form; the
    last context is the start of a text. A word has at most ``contexts`` cells.
    """
    known = np.array(sorted(context_of), np.int64)
    own = np.array([context_of[k] for k in known.tolist()], np.int64)
    wanted = None if only is None else np.array(sorted(only), np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((known, own, wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own, wanted = shared.value
        for keys, numbers in unpacked(batches):
            context = context_by_form(keys, contexts)
            found, at = look_up(keys, known)
            context[found] = own[at]
            cells = numbers * np.int64(contexts)
            cells[0] += contexts - 1
            cells[1:] += context[numbers[:-1]]
            if wanted is not None:
                cells = cells[look_up(keys, wanted)[0][numbers]]
            cells, n = counted(cells)
            word = cells // contexts
            yield pa.RecordBatch.from_arrays([pa.array(keys[word]), pa.array(cells - word * contexts, pa.int32()), pa.array(n)], names=["key", "context", "n"])

    # A packet's cells are summed up already, so they are dealt out once, by word.
    cells = numbered(texts).select("words", "numbers").mapInArrow(count, "key long, context int, n long").repartition("key").sortWithinPartitions("key")
    return cells.mapInArrow(_gathered, "key long, cells binary")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word from cells that are sorted by word."""

    def rows(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        cells = table["n"].to_numpy() << CONTEXT_BITS | table["context"].to_numpy()
        ends = np.append(starts, len(cells)).astype(np.int32) * cells.itemsize
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(cells)])
        return pa.RecordBatch.from_arrays([table["key"].combine_chunks().take(pa.array(starts)), packed], names=["key", "cells"])

    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
        if not table.num_rows:
            continue
        words = table["key"].combine_chunks()
        starts = np.flatnonzero(np.append(True, pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)))
        if len(starts) > 1:
            yield rows(table.slice(0, starts[-1]), starts[:-1])
        # The last word may go on in the next batch; a very common one is summed up as it comes.
        waiting = table.slice(starts[-1]).group_by(["key", "context"]).aggregate([("n", "sum")]).rename_columns(["key", "context", "n"])
    if waiting is not None:
        yield rows(waiting, np.array([0]))


Choice = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _cells_of(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, context and number of all cells."""
    sizes = pc.binary_length(packed).to_numpy() // 8
    cells = np.frombuffer(b"".join(packed.to_pylist()), np.int64)
    return np.repeat(np.arange(len(packed)), sizes), cells & (1 << CONTEXT_BITS) - 1, cells >> CONTEXT_BITS


def _dense(packed: pa.BinaryArray, contexts: int) -> np.ndarray:
    """One row per word with its number for each context."""
    row, context, n = _cells_of(packed)
    return np.bincount(row * contexts + context, n, minlength=len(packed) * contexts).reshape(len(packed), contexts)


def class_table(followed: DataFrame, contexts: int, classes: int, choose: Choice) -> np.ndarray:
    """How often each context precedes each class, when ``choose`` gives the words' classes (-1 for none)."""
    shared = followed.sparkSession.sparkContext.broadcast(choose)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((contexts, classes))
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                counts = _dense(part.column(1), contexts)
                own = shared.value(part.column(0).to_numpy(), counts)
                member = np.zeros((len(own), classes))
                member[np.flatnonzero(own >= 0), own[own >= 0]] = 1
                table += counts.T @ member
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(table.ravel()[cells].astype(np.int64))], names=["cell", "n"])

    table = np.zeros(contexts * classes)
    for row in followed.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[row.cell] = row.n
    return table.reshape(contexts, classes)


@dataclass(frozen=True)
class ByTable:
    """Classes from a table of the last round; rare words and the end mark have theirs by form."""

    table: np.ndarray  # contexts by exchanged classes

    def __call__(self, keys: np.ndarray, followed: np.ndarray) -> np.ndarray:
        count = self.table.shape[1]
        own = count + np.where(keys & 7 == END_BITS, FORMS, keys & 7)
        frequent = (followed.sum(axis=1) >= FREQUENT) & (keys & 7 != END_BITS)
        own[frequent] = best_classes(followed[frequent], self.table)
        return own


@dataclass(frozen=True)
class ByWord:
    """Classes of the words in a dictionary."""

    known: dict[int, int]

    def __call__(self, keys: np.ndarray, followed: np.ndarray) -> np.ndarray:
        return np.array([self.known.get(k, -1) for k in keys.tolist()], np.int64)


def exchange_rounds(followed: DataFrame, contexts: int, classes: int, start: dict[int, int], rounds: int) -> tuple[ByTable, np.ndarray]:
    """Sort all frequent words into ``classes``, beginning with those of ``start``.

    Returns what gives each word its class, and how often each context precedes these
    classes, the forms and the end mark.
    """
    table = class_table(followed, contexts, classes, ByWord(start))
    for _ in range(rounds):
        choose = ByTable(table[:, :classes])
        table = class_table(followed, contexts, classes + FORMS + 1, choose)
    return choose, table


def classified(followed: DataFrame, contexts: int, choose: Choice) -> DataFrame:
    """``key``, its count ``n`` and its ``class``."""
    shared = followed.sparkSession.sparkContext.broadcast(choose)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                counts = _dense(part.column(1), contexts)
                own = shared.value(part.column(0).to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts.sum(axis=1).astype(np.int64)), pa.array(own, pa.int32())], names=["key", "n", "class"])

    return followed.mapInArrow(run, "key long, n long, class int")


@dataclass(frozen=True)
class Model:
    """What every task needs: of bounded size, whatever the corpus."""

    total: int  # tokens in training texts
    distinct: int
    words: dict[int, tuple[int, int, int]]  # of the commonest words: count, class as context, class
    log_next: np.ndarray  # of a class after a context
    log_size: np.ndarray  # of each class: what a word's count is divided by

    def inside(self, n: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Log10 probability of words with counts ``n`` within their classes; a form also holds one unseen word."""
        by_form = (own >= len(self.log_size) - 1 - FORMS) & (own < len(self.log_size) - 1)
        return np.log10(np.maximum(n + by_form, 1)) - self.log_size[own]


def fit(texts: DataFrame, counts: DataFrame, vocabulary: int = 500, classes: int = 60, common: int = 300_000) -> tuple[Model, DataFrame]:
    """Learn the model from all training ``texts`` and their word ``counts``; also the class of every word.

    ``vocabulary`` words are exchanged one by one and serve as contexts for the others. At
    most ``common`` words are sent to the tasks: all that occur at least as often as the
    lowest power of two that keeps to this bound.
    """
    bits = F.length(F.bin("n"))
    by_size = counts.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect()
    least, held = 64, 0
    for row in sorted(by_size, key=lambda r: -r.bits):
        held += row.words
        if held > common:
            break
        least = row.bits
    head = {r.key: r.n for r in counts.where(bits >= least).select("key", "n").toLocalIterator()}
    end = int(keys_of([END])[0])
    top = sorted(head.keys() - {end}, key=lambda k: (-head[k], k))[:vocabulary]

    symbols = {key: i for i, key in enumerate(top)}
    contexts = len(top) + FORMS + 1
    followed = count_contexts(texts, symbols, contexts, [k for k, n in head.items() if n >= FREQUENT or k in symbols or k == end]).checkpoint()
    pairs = np.zeros((len(top) + 1, len(top) + 1))
    for row in followed.where(F.col("key").isin([*top, end])).toLocalIterator():
        _, context, n = _cells_of(pa.array([row.cells], pa.binary()))
        kept = (context < len(top)) | (context == contexts - 1)
        np.add.at(pairs[:, symbols.get(row.key, len(top))], np.minimum(context[kept], len(top)), n[kept])
    own = exchange_classes(pairs, classes + 1)
    choose, _ = exchange_rounds(followed, contexts, classes, {k: int(own[i]) for k, i in symbols.items()}, rounds=4)
    context_of = {r.key: r["class"] for r in classified(followed, contexts, choose).where(F.col("class") < classes).select("key", "class").toLocalIterator()}

    contexts = classes + FORMS + 1
    followed = count_contexts(texts, context_of, contexts).checkpoint()
    choose, table = exchange_rounds(followed, contexts, classes, context_of, rounds=2)
    words = classified(followed, contexts, choose).checkpoint()
    sizes = table.sum(axis=0)
    sizes[classes : classes + FORMS] += 1
    for row in words.where((F.col("class") >= classes) & (F.col("class") < classes + FORMS)).groupBy("class").agg(F.count(F.lit(1)).alias("words")).collect():
        sizes[row["class"]] += row.words
    following = table + 0.5
    common_words = {r.key: (r.n, context_of[r.key] if r.key in context_of else int(context_by_form(r.key, contexts)), r["class"]) for r in words.where(bits >= least).toLocalIterator()}
    log_next = np.log10(following / following.sum(axis=1, keepdims=True))
    return Model(sum(r.n for r in by_size), sum(r.words for r in by_size), common_words, log_next, np.log10(np.maximum(sizes, 1))), words


def score_documents(docs: DataFrame, held_out: F.Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a class bigram and a plain word model.

    The models learn from all rows where ``held_out`` is not true. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end mark), ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (words by frequency, add-one
    smoothed) and ``score`` (the class model), one row per input row. A null or empty
    text is only the end mark. Without any training text every word is equally unknown.
    An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    held_out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    texts = numbered(keyed_texts(docs, id_col, text_col, held_out.alias("held_out"))).checkpoint()
    train = texts.where(~F.col("held_out"))
    model, words = fit(train, count_words(train).checkpoint())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rare_type = pa.list_(pa.struct([("key", pa.int64()), ("context", pa.int32()), ("times", pa.int64())]))
    forms_from = len(model.log_size) - 1 - FORMS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        contexts = len(m.log_next)
        common = np.fromiter(m.words, np.int64, len(m.words))
        order = np.argsort(common)
        common, about_common = common[order], np.array(list(m.words.values()), np.int64).reshape(-1, 3)[order]
        for batch in batches:
            for row, (keys, numbers) in enumerate(unpacked([batch])):
                # Words that are not among the commonest are looked up later: count and class are still unknown.
                n, context, own = np.zeros(len(keys), np.int64), context_by_form(keys, contexts), np.full(len(keys), -1)
                own[0] = contexts - 1
                found, at = look_up(keys, common)
                n[found], context[found], own[found] = about_common[at].T
                inside, log_count = m.inside(n, own), np.log10(n + 1.0)
                ids, held_out = batch.column("doc_id")[row].values, batch.column("held_out")[row].as_py()
                text_ends = np.flatnonzero(numbers == 0) + 1
                first = 0
                while first < len(text_ends):
                    # Some texts at a time, so that memory does not follow the packet.
                    start = text_ends[first - 1] if first else 0
                    last = max(first + 1, int(np.searchsorted(text_ends, start + 500_000)))
                    ends, tokens = text_ends[first:last] - start, numbers[start : text_ends[last - 1]]
                    before = np.append(contexts - 1, context[tokens[:-1]])
                    sizes = np.diff(ends, prepend=0)
                    text = np.repeat(np.arange(len(ends)), sizes)
                    here = own[tokens] >= 0
                    sure, after = tokens[here], before[here]
                    per_text = lambda values: np.bincount(text[here], values, minlength=len(ends))
                    rest, times = counted((text[~here] * contexts + before[~here]) * len(keys) + tokens[~here])
                    place = rest // len(keys)
                    rare = pa.StructArray.from_arrays(
                        [pa.array(keys[rest - place * len(keys)]), pa.array(place % contexts, pa.int32()), pa.array(times)], fields=list(rare_type.value_type)
                    )
                    columns = {
                        "doc_id": ids.slice(first, len(ends)),
                        "held_out": pa.array(np.full(len(ends), held_out)),
                        "n_tokens": pa.array(sizes),
                        "n_common": pa.array(per_text(n[sure] > 0).astype(np.int64)),
                        "log_counts": pa.array(per_text(log_count[sure])),
                        "log_class": pa.array(per_text(m.log_next[after, own[sure]] + inside[sure])),
                        "rare": pa.ListArray.from_arrays(pa.array(np.searchsorted(place // contexts, np.arange(len(ends) + 1)), pa.int32()), rare),
                    }
                    yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])
                    first = last

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = texts.mapInArrow(
        score,
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_common long, log_counts double, log_class double, "
        "rare array<struct<key:long,context:int,times:long>>",
    )
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    steps = [(i, j, float(model.log_next[i, j] - model.log_size[j])) for i in range(len(model.log_next)) for j in range(len(model.log_size))]
    steps = docs.sparkSession.createDataFrame(steps, "context int, class int, log_step double")
    n, by_form = F.coalesce("n", F.lit(0)), F.coalesce("class", forms_from + F.col("key").bitwiseAND(7)).cast("int")
    rare = (
        scored.select("row", F.explode("rare").alias("of"))
        .select("row", "of.*")
        .join(words, "key", "left")
        .select("row", "context", "times", n.alias("n"), by_form.alias("class"))
        .join(F.broadcast(steps), ["context", "class"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_rare"),
            F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_rare"),
            F.sum(F.col("times") * (F.col("log_step") + F.log10(F.col("n") + (F.col("class") >= forms_from).cast("int")))).alias("class_rare"),
        )
    )
    or_none = lambda column: F.coalesce(column, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + or_none("n_rare")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + or_none("log_rare") - F.col("n_tokens") * math.log10(model.total + model.distinct + 1)).alias("base_score"),
        (F.col("log_class") + or_none("class_rare")).alias("score"),
    )
