"""Suffix arrays by induced sorting, and common prefixes in text order."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a letter later."""
    n = len(text)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int64) - text[:-1])
    step[-1] = -1  # the last letter is followed by nothing, which sorts first
    places = np.where(step != 0, np.arange(n), n - 1)
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (small non-negative integers) in sorted order.

    Suffixes that are smaller than both neighbours are sorted first: by the pieces up to
    the next such suffix and, where pieces repeat, recursively by the names of the
    pieces. All others follow from them in two passes over the buckets of first letters.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller_than_next(text)
    is_valley = np.zeros(n, bool)
    is_valley[1:] = smaller[1:] & ~smaller[:-1]
    valleys = np.flatnonzero(is_valley)
    ends = np.cumsum(np.bincount(text))
    letters, rising = text.tolist(), smaller.tolist()

    if len(valleys) > 1:
        # With its direction in each letter no piece is the start of another one.
        directed = (2 * text.astype(np.int64) + smaller).astype(">u4").tobytes()
        ends_at = [*(4 * valleys[1:] + 4).tolist(), None]
        pieces = [directed[start:end] for start, end in zip((4 * valleys).tolist(), ends_at)]
        name_of = {piece: name for name, piece in enumerate(sorted(set(pieces)))}
        names = np.fromiter(map(name_of.__getitem__, pieces), np.int64, len(pieces))
        valleys = valleys[suffix_array(names) if len(name_of) < len(pieces) else np.argsort(names)]

    order = [-1] * n
    free = ends.tolist()
    for start in valleys[::-1].tolist():
        letter = letters[start]
        free[letter] -= 1
        order[free[letter]] = start
    free = [0, *ends[:-1].tolist()]
    # The last suffix goes first: the empty suffix behind it would induce it.
    order[free[letters[-1]]] = n - 1
    free[letters[-1]] += 1
    for start in order:  # grows ahead of the loop
        if start > 0 and not rising[start - 1]:
            letter = letters[start - 1]
            order[free[letter]] = start - 1
            free[letter] += 1
    free = ends.tolist()
    for i in range(n - 1, -1, -1):
        start = order[i] - 1
        if start >= 0 and rising[start]:
            letter = letters[start]
            free[letter] -= 1
            order[free[letter]] = start
    return np.array(order)


def common_prefixes(text: str | bytes, order: np.ndarray, limit: int, starts: np.ndarray) -> np.ndarray:
    """For each of ``starts`` (ascending), the letters its suffix shares with the one sorted before it, up to ``limit``.

    From one start to the next this falls by at most one, so the comparison goes on
    where the last one ended.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    shared, length, last = [], 0, -2
    for start, other in zip(starts.tolist(), before[starts].tolist()):
        length = max(0, length - 1) if start == last + 1 else 0
        last = start
        if other < 0:
            length = 0
        elif max(start, other) + limit <= len(text) and text[start + length : start + limit] == text[other + length : other + limit]:
            length = limit
        else:
            rest = min(limit, len(text) - max(start, other))
            while length < rest and text[start + length] == text[other + length]:
                length += 1
        shared.append(length)
    return np.array(shared, np.int64)
