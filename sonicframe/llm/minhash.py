"""MinHash signatures of many sets at once, their band keys and short sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sonicframe.llm.text import mix

#: Bits of a sketch, and how many may differ between two sets for them to count as candidates. Sets
#: with a Jaccard similarity of 0.75 differ in 64 of 512 bits on average, with a standard deviation of 7.5.
SKETCH_BITS = 512
SKETCH_SLACK = 106
SKETCH_COLUMNS = [f"s{k}" for k in range(SKETCH_BITS // 64)]


@dataclass(frozen=True)
class MinHash:
    """``bands`` keys of ``rows`` minima each, from universal hash functions modulo 2^32.

    Two sets of similarity s share a key with probability 1 - (1 - s^rows)^bands.
    """

    bands: int
    rows: int
    seed: int = 20_240_601

    def functions(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        n = self.bands * self.rows
        return rng.integers(1, 1 << 32, n, dtype=np.uint32) | np.uint32(1), rng.integers(0, 1 << 32, n, dtype=np.uint32)

    def minima(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row of minima per set. ``hashes`` has the sets' 64-bit hashes one after another, with or
        without repeats, ``sizes`` how many belong to each; none may be 0."""
        factors, offsets = self.functions()
        out = np.empty((len(factors), len(sizes)), dtype=np.uint32)
        ends = np.cumsum(sizes)
        done = 0
        while done < len(sizes):  # pieces that fit the processor's cache
            start = ends[done] - sizes[done]
            end = max(done + 1, int(np.searchsorted(ends, start + 32_768, "right")))
            part = (hashes[start : ends[end - 1]] >> np.uint64(32)).astype(np.uint32)
            firsts = ends[done:end] - sizes[done:end] - start
            values = np.empty_like(part)
            for k, (a, b) in enumerate(zip(factors, offsets)):
                np.multiply(part, a, out=values)
                np.add(values, b, out=values)
                out[k, done:end] = np.minimum.reduceat(values, firsts)
            done = end
        return out.T

    def minima_of(self, sets: list[np.ndarray]) -> np.ndarray:
        """The minima of sets that are arrays of their own."""
        if not sets:
            return np.empty((0, self.bands * self.rows), dtype=np.uint32)
        return self.minima(np.concatenate(sets), np.array([len(s) for s in sets]))

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """Band keys as signed 64-bit integers, one row per set."""
        grouped = minima.reshape(len(minima), self.bands, self.rows).astype(np.uint64)
        key = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), grouped.shape[:2]).copy()
        for r in range(self.rows):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, r])
        return key.view(np.int64)


SKETCH = MinHash(bands=1, rows=SKETCH_BITS, seed=20_240_602)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One bit of each of many minima, packed into signed 64-bit integers, one row per set."""
    bits = (mix(SKETCH.minima_of(sets).astype(np.uint64)) >> np.uint64(63)).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)


SET_SCHEMA = "id bigint, content string, " + ", ".join(f"{c} bigint" for c in SKETCH_COLUMNS)


def set_batch(ids: pa.Array, contents: list[str], sets: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of SET_SCHEMA: the text that each set comes from, which is smaller than the set, and its sketch."""
    columns = [pa.array(c) for c in sketches(sets).T]
    return pa.RecordBatch.from_arrays([ids, pa.array(contents, pa.string()), *columns], ["id", "content", *SKETCH_COLUMNS])
