"""Shared text helpers: ASCII lower-casing as a column, and word and shingle hashes as arrays."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = string.ascii_uppercase, string.ascii_lowercase
LOWER_BYTES = bytes.maketrans(_UPPER.encode(), _LOWER.encode())
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the faster built-in, with the same result."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 14)
            steps = np.full(size, _BASE)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps = np.full(size, _BASE_INVERSE)
            steps[0] = 1
            self.down = np.cumprod(steps, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per white-space separated word (separators: 0x20 and 0x09 to 0x0D), in order.

    A polynomial over the word's bytes, taken from running sums over the whole text, so the cost
    does not depend on the number of words.
    """
    if not data:
        return np.empty(0, dtype=np.uint64)
    chars = np.frombuffer(data, dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[chars], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _POWERS.get(len(chars) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:-1])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one shingle, no words make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = mix(out * _BASE + words[k : k + n])
    return out


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct word-shingle hashes of a text whose letters A-Z are lower-cased."""
    return np.unique(shingles(word_hashes((text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES)), size))


class WordMemory(dict):
    """What was worked out for words, within a bound; words that keep coming back stay longest."""

    def __init__(self, most: int = 400_000) -> None:
        super().__init__()
        self.most = most
        self.before: set[str] = set()

    def trim(self) -> None:
        """If it is over the bound, keep only words that were also there the last time."""
        if len(self) > self.most:
            again = {w: v for w, v in self.items() if w in self.before}
            self.before = set(self)
            self.clear()
            if len(again) <= self.most // 2:
                self.update(again)


def slices(batches, most_rows: int = 512, most_bytes: int = 4_000_000) -> Iterator:
    """Cut Arrow batches into short ones, so that few whole texts are Python objects at a time."""
    for batch in batches:
        rows = max(1, min(most_rows, batch.num_rows * most_bytes // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def unused_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores before it until no column in ``taken`` has it."""
    while name.lower() in {c.lower() for c in taken}:
        name = "_" + name
    return name
