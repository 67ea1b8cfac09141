"""Personal data in texts, found by patterns and by labelers that are weighed against each other.

Emails, IP addresses, payment cards and phone numbers of a strict form are found by
patterns alone. Looser candidates, such as a card number without a valid check digit,
a spelled-out email or a secret token, are voted on by labelers that look at their
form, at word lists and at the context. Nobody labels anything by hand:
expectation-maximisation over all votes estimates how reliable each labeler is, and
the resulting probabilities train the classifier that decides on each candidate.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.texts import portions

#: In the order in which spans of the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_IN_FOURS = re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]+)+")
_ASSIGNED = re.compile(r"[=:] ?\"?([A-Za-z0-9+/_-]{16,})")

#: Words before a candidate that speak for or against personal data, per kind.
GAZETTEER = {
    "email": ({"mail", "email", "e-mail", "contact", "write"}, {"example"}),
    "card": ({"card", "visa", "mastercard", "credit", "debit", "iban", "account"}, {"isbn", "order", "invoice", "serial", "id"}),
    "phone": ({"phone", "tel", "telephone", "mobile", "call", "fax", "whatsapp"}, {"isbn", "order", "invoice", "page", "id"}),
    "secret": ({"token", "key", "secret", "password", "passwd", "pwd", "auth", "bearer"}, {"sha", "sha1", "sha256", "md5", "commit", "checksum", "digest"}),
}
_WORD = re.compile(r"[a-z0-9-]+")


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards use."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, floor = text.find("@"), 0
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        while domain and start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def strict_spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int]]]:
    """Spans of the strict forms as (start, index of the kind, end), and runs of digits that are no card."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    rest = []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn_valid(digits):
            spans.append((m.start(), 2, m.end()))
        elif 7 <= len(digits) <= 19:
            rest.append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans), rest


@dataclass(frozen=True)
class Candidate:
    start: int
    end: int
    kind: int
    votes: tuple[int, ...]  # of each labeler: 1 personal, 0 not, -1 no opinion
    traits: tuple[int, ...]  # small numbers that describe the span and its surroundings


def candidates(text: str, taken: list[tuple[int, int, str]], digit_runs: list[tuple[int, int]]) -> Iterator[Candidate]:
    """Loose candidates that reach beyond every span in ``taken``, with the labelers' votes.

    Candidates may overlap: a token can begin with digits that look like a phone number.
    """
    found = [(a, b, 2 if sum(c.isdigit() for c in text[a:b]) >= 12 else 3) for a, b in digit_runs]
    if "(at)" in text or "[at]" in text:
        found += [(*m.span(), 0) for m in _SPELLED_EMAIL.finditer(text)]
    if "=" in text or ":" in text:
        found += [(*m.span(1), 4) for m in _ASSIGNED.finditer(text)]
    starts = [a for a, _, _ in taken]
    reach = list(accumulate((b for _, _, b in taken), max))
    for start, stop, kind in sorted(found):
        before = bisect_right(starts, start)
        if before and stop <= reach[before - 1]:
            continue
        value = text[start:stop]
        before = text[max(0, start - 40) : start].lower()
        near = set(_WORD.findall(before)[-4:])
        good, bad = GAZETTEER[KINDS[kind]]
        attached = text[start - 1 : start].isalnum() or text[stop : stop + 1].isalnum()
        digits = sum(c.isdigit() for c in value)
        # A card's check digit has failed already: written in fours or near a word for cards it is a misspelt one, else just a number.
        is_card = kind == 2
        shape = (True, None, _IN_FOURS.fullmatch(value), " " in value or "-" in value, len(set(value)) >= 10 and 0 < digits < len(value))[kind]
        votes = (
            1 if shape else -1 if is_card else 0,
            1 if near & good else 0 if near & bad or is_card and not shape else -1,
            0 if attached else 1 if before.rstrip(" \"'").endswith((":", "=", "+", "#")) else -1,
            -1 if kind in (0, 4) else 0 if len(set(value) - set(" -")) <= 2 else -1,
        )
        yield Candidate(start, stop, kind, votes, (min(9, (stop - start) // 4), int(attached), int(bool(near & good)), int(bool(near & bad)), int(bool(shape))))


def outermost(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The (start, kind, end) that lie in no other one; of equal ones the first kind."""
    kept, reach = [], 0
    for start, kind, end in sorted(spans, key=lambda s: (s[0], -s[2], s[1])):
        if end > reach:
            kept.append((start, kind, end))
            reach = end
    return kept


def estimate_votes(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is personal for each pattern of votes, by expectation-maximisation.

    Starts from the share of positive votes. Each round re-estimates how often each
    labeler votes for personal and other candidates when it has an opinion. Labelers are
    taken to be right nine times in ten, with the weight of a tenth of their votes, so
    that a labeler whom no other one checks can't come to mean its opposite.
    """
    patterns = list(counts)
    votes = np.array(patterns)
    n = np.array([counts[p] for p in patterns], float)
    belief = np.clip([np.mean([v for v in p if v >= 0] or [0.5]) for p in patterns], 0.1, 0.9)
    for _ in range(rounds):
        log_odds = np.log((n @ belief + 1) / (n @ (1 - belief) + 1)) * np.ones(len(patterns))
        for labeler in votes.T:
            voted = labeler >= 0
            trust = 1 + 0.1 * n[voted].sum()
            yes = np.bincount(labeler[voted], (n * belief)[voted], 2) + trust * np.array([0.1, 0.9])
            no = np.bincount(labeler[voted], (n * (1 - belief))[voted], 2) + trust * np.array([0.9, 0.1])
            log_odds[voted] += (np.log(yes / yes.sum()) - np.log(no / no.sum()))[labeler[voted]]
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(patterns, belief.tolist()))


def _design(traits: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(traits), 1)), np.eye(10)[traits[:, 0]], traits[:, 1:]])


def fit_classifier(examples: dict[int, list[tuple[tuple[int, ...], float, int]]], steps: int = 300) -> dict[int, np.ndarray]:
    """Logistic regression per kind on (traits, probability, number of such candidates)."""
    weights = {}
    for kind, rows in examples.items():
        x, p = _design(np.array([r[0] for r in rows])), np.array([r[1] for r in rows])
        n = np.array([r[2] for r in rows], float) / sum(r[2] for r in rows)
        w = np.zeros(x.shape[1])
        for _ in range(steps):
            w += 2 * x.T @ (n * (p - 1 / (1 + np.exp(-x @ w)))) - 1e-3 * w
        weights[kind] = w
    return weights


def train(docs: DataFrame, text_col: str = "text") -> dict[int, np.ndarray]:
    """Weigh the labelers and fit the classifier on the candidates of all documents.

    Tasks send only counts per combination of votes and traits, which are a few
    thousand at most however large the corpus is.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in portions(batches):
            for text in batch.column(0).to_pylist():
                seen.update((c.kind, *c.votes, *c.traits) for c in candidates(text, *strict_spans(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(map(list, seen)), pa.list_(pa.int32())), pa.array(list(seen.values()), pa.int64())], names=["key", "n"])

    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = texts.mapInArrow(count, "key array<int>, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    examples: dict[int, list] = {}
    for kind in sorted({r.key[0] for r in rows}):
        own = [r for r in rows if r.key[0] == kind]
        votes: Counter = Counter()
        for r in own:
            votes[tuple(r.key[1:5])] += r.n
        belief = estimate_votes(votes)
        examples[kind] = [(tuple(r.key[5:]), belief[tuple(r.key[1:5])], r.n) for r in sorted(own, key=lambda r: r.key)]
    return fit_classifier(examples)


def spans_in(text: str, weights: dict[int, np.ndarray], threshold: float = 0.5) -> list[tuple[int, int, int, bool]]:
    """All spans as (start, index of the kind, end, whether its form is strict), in that order."""
    strict, digit_runs = strict_spans(text)
    more = outermost([(c.start, c.kind, c.end) for c in candidates(text, strict, digit_runs) if _score(weights, c) >= threshold])
    return sorted([*((*span, True) for span in strict), *((*span, False) for span in more)])


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans count as one."""
    parts, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in every text, one row per input row.

    Returns ``doc_id``, ``spans``, an array of (``kind``, ``start``, ``stop``,
    ``strict``) by start and kind, counted in code points, end exclusive, and ``masked``, the text with
    its spans replaced by their kinds. Strict forms
    are always listed; other candidates when the classifier gives them ``threshold``
    or more, unless they lie inside another such one. A null or empty text has no spans; repeated rows
    get the same spans, and an empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text_col))  # a few numbers per kind
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("strict", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in portions(batches):
            texts = batch.column(1).to_pylist()
            found = [spans_in(text, weights, threshold) for text in texts]
            listed = [[{"kind": KINDS[k], "start": a, "stop": b, "strict": s} for a, k, b, s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(listed, span_type), pa.array(map(masked, texts, found), pa.string())], names=["doc_id", "spans", "masked"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(find, f"doc_id {id_type}, spans array<struct<kind:string,start:int,stop:int,strict:boolean>>, masked string")


def _score(weights: dict[int, np.ndarray], candidate: Candidate) -> float:
    if candidate.kind not in weights:
        return 0.0
    return float(1 / (1 + np.exp(-_design(np.array([candidate.traits]))[0] @ weights[candidate.kind])))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each strict kind, a digest of them, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
