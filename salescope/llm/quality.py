"""Quality rules that clean line by line before they judge the document.

Each line is tested for sentence punctuation, navigation and boilerplate. Lines
that fail are removed, and a document that loses too much of its text that way is
rejected, as is one that is very short or mostly repeats itself. All rules are
column expressions, so the whole pass runs inside the scan's stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.texts import WHITE_SPACE

SPACES = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Phrases of notices that sites repeat under every text, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "cookie settings",
    "accept cookies",
    "use cookies",
    "enable javascript",
    "licensed under",
    "released under",
    "general public license",
    "powered by",
    "privacy policy",
    "read more",
    "share this",
    "sign up for",
    "subscribe to our",
    "terms of service",
    "terms of use",
)
SENTENCE_ENDS = ".!?…:;,\"'”»)"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def words(text: Column) -> Column:
    """The runs of ``text`` between ASCII white space."""
    return _let(F.btrim(text, F.lit(WHITE_SPACE)), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACES)))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a run of eight that the same text holds at least twice.

    ``hashes`` has a 64-bit hash for each word. Hashes of two, four and eight words
    are made by joining neighbours; only texts with an equal pair are looked at closer.
    """

    def covered(runs: Column) -> Column:
        ranked = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, k: F.coalesce(F.when(k > 0, F.get(s, k - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
        starts = _let(ranked, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, k: same(s, x, k)), lambda x: x["i"])))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
            lambda a: a["n"],
        )

    join = lambda h, step: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))
    runs = lambda h: _let(join(h, 1), lambda two: _let(join(two, 2), lambda four: F.slice(join(four, 4), 1, F.size(h) - WINDOW + 1)))
    count = lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r))
    return F.when(F.size(hashes) <= WINDOW, F.lit(0)).otherwise(_let(runs(hashes), count)).cast("long")


def line_passes(line: Column) -> Column:
    """The rules for one line: reads like a sentence, not like a menu, a notice or decoration.

    A line passes when it has few symbols and separators for its length, is not
    shouted, ends or continues like prose and, unless it is a long paragraph, is free
    of boilerplate phrases.
    """

    def notice(lower: Column) -> Column:
        found = [lower.contains(phrase) for phrase in BOILERPLATE]
        return reduce(or_, found)

    def reads_well(n_words: Column) -> Column:
        return (
            ((n_words >= 10) | F.lit(SENTENCE_ENDS).contains(F.right(F.rtrim(line), F.lit(1))))
            & (5 * _count(line, SYMBOLS + "»•·") <= n_words)
            & (5 * (F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("")))) <= 2 * n_words)
        )

    return _let(_count(F.btrim(line), " ") + 1, reads_well) & ((F.length(line) > 300) | ~_let(F.lower(line), notice))


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    min_kept_percent: int = 50,
) -> DataFrame:
    """Measures, verdict and cleaned text of every document, one row per input row.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive), ``kept`` and
    ``cleaned``, the lines that pass joined as they were. Documents that repeat the
    same word over and over are rejected too. A null or blank text has no
    words and is rejected. Repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    has_word = lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    lines = F.split("text", "\n")
    written = F.filter(lines, has_word)
    stuttered = lambda h: F.size(F.filter(h, lambda x, i: x == F.get(h, i + 1))).cast("long")
    measures = lambda w: F.struct(
        F.size(w).cast("long").alias("n"),
        F.length(F.array_join(w, "")).cast("long").alias("chars"),
        _let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(repeated_words(h).alias("repeated"), stuttered(h).alias("stuttered"))).alias("of"),
    )
    measured = rows.select(
        "doc_id",
        "text",
        _let(words(F.col("text")), measures).alias("w"),
        _let(written, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda line: ~has_word(line) | line_passes(line)), "\n").alias("cleaned"),
    )
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return measured.select(
        "doc_id",
        F.col("w.n").alias("n_words"),
        F.col("w.chars").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.col("w.of.repeated").alias("n_repeat_words"),
        (100 * F.col("w.of.stuttered") > max_repeated_percent * F.col("w.n")).alias("stutters"),
        F.when(F.length("cleaned") == F.length("text"), F.col("w.chars")).otherwise(F.length(_without(F.col("cleaned"), WHITE_SPACE))).alias("cleaned_chars"),
        "cleaned",
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("stutters") & (100 * F.col("cleaned_chars") >= min_kept_percent * F.col("word_chars"))).alias("kept"),
        "cleaned",
    )
