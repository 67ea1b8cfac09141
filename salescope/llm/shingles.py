"""Hashes of word shingles, computed for whole texts at once."""

from __future__ import annotations

import hashlib

import numpy as np

from salescope.llm.texts import LOWER

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Random-looking 64-bit value of each byte.
_BYTES = np.array([int.from_bytes(hashlib.blake2b(bytes([b]), digest_size=8).digest(), "little") for b in range(256)], np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    if count > 1:
        out[1:] = base
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, grown as longer texts come."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(_INVERSE, 1 << 12)

    @classmethod
    def to(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_BASE, 2 * count), _powers(_INVERSE, 2 * count)
        return cls.up, cls.down


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return values ^ (values >> np.uint64(33))


def window_hashes(data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` bytes, and the prefix sums that ``run_hashes`` needs."""
    _, down = _Powers.to(len(data) + 1)
    sums = prefix_sums(data)
    with np.errstate(over="ignore"):
        return mix((sums[size:] - sums[:-size]) * down[: len(sums) - size]), sums


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sum of the bytes' values, each weighted by its place."""
    up, _ = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end, the same wherever they stand."""
    with np.errstate(over="ignore"):
        return mix((sums[ends] - sums[starts]) * _Powers.to(len(sums))[1][starts])


def normalised(text: bytes) -> bytes:
    """The words of a text, A-Z lower-cased, with one space between them."""
    return b" ".join(text.translate(LOWER).split())


class _WordHashes(dict):
    """A 64-bit digest of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = digest = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return digest


_WORDS = _WordHashes()


def shingle_hashes(words: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words.

    ``words`` comes from ``normalised``. With fewer words the whole text is the one
    shingle; without words there is none. Words are digested one by one, so no text can be
    made up whose runs get the same hash.
    """
    digests = np.array(list(map(_WORDS.__getitem__, words.split())), np.uint64)
    if not len(digests):
        return digests
    count = max(1, len(digests) - size + 1)
    hashes = np.full(count, min(size, len(digests)), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(min(size, len(digests))):
            hashes = mix(hashes * np.uint64(_BASE) + digests[i : i + count])
    return np.unique(hashes)
