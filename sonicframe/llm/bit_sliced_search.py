"""Exact top-k search by inner product over a bit-sliced index.

The index keeps blocks of rows. In a block every attribute (vector component) is a stack of bitmaps,
one per binary digit, with one bit per row. A query adds up the bitmaps of all attributes, each shifted
by the digits of the query's own component, so the scores of all rows of the block come out as a stack
of bitmaps too. Its best rows are then chosen from the most significant digit downward, without reading
a single score: rows with the digit set go ahead of those without it. Rows that are still equal after
the last digit tie exactly, and those with the smallest ids are taken.

Every block meets every chunk of queries once, in a join on (block, chunk). Work per pair is fixed, so
it grows as rows times queries, and memory does not grow at all.

Defined cases: rows without an id, and vectors that are null or hold null, NaN or infinite components,
take no part on either side. Shorter vectors count as ending in zeros. A query never finds rows with its
own id. Repeated rows are found once for each copy. A score that does not fit a long is an error.
Empty tables give empty results. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.llm.vectors import matrix, usable, whole_numbers

#: Rows of one block of the index, and queries that meet it at a time.
BLOCK_ROWS = 32_768
CHUNK_QUERIES = 256

INDEX_SCHEMA = "block bigint, n int, width int, digits int, ids binary, lows binary, slices binary"
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def slice_rows(ids: np.ndarray, values: np.ndarray) -> dict:
    """The bitmaps of one block: attribute by attribute, digit by digit, rows in order of their ids."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    lows = values.min(axis=0)
    above = (values - lows).astype(np.uint64)
    digits = max(1, int(above.max(initial=0)).bit_length())
    padded = np.zeros((values.shape[1], -(-len(ids) // 64) * 64), dtype=np.uint64)
    padded[:, : len(ids)] = above.T
    bits = [np.packbits((padded >> np.uint64(k) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little") for k in range(digits)]
    return {
        "n": len(ids), "width": values.shape[1], "digits": digits,
        "ids": ids.tobytes(), "lows": lows.tobytes(), "slices": np.stack(bits, axis=1).tobytes(),
    }


def build_index(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Index every usable vector by floor(scale * x) of its components; one row per block of rows."""
    rows = whole_vectors(vectors, scale, id_col, vector_col)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        block = slice_rows(table["id"].to_numpy(), matrix(table["v"].combine_chunks()))
        return pa.Table.from_pylist([{"block": key[0].as_py()} | block], schema=_arrow(INDEX_SCHEMA))

    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInArrow(pack, INDEX_SCHEMA)


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): the usable rows with their vectors as whole numbers."""
    kept = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    return kept.select(F.col(id_col).cast("bigint").alias("id"), whole_numbers(F.col(vector_col), scale).alias("v"))


def _arrow(schema: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _add(maps: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Add bitmaps: ``maps[t]`` holds those worth 2^t, one per line. Yields the sum's digits, lowest first.

    Three bitmaps of one worth become one of the same worth and one carried to the next (a full adder),
    until one is left.
    """
    carried: list[np.ndarray] = []
    t = 0
    while t < len(maps) or carried:
        left = np.concatenate([*maps[t : t + 1], *carried])
        carried = []
        while len(left) > 1:
            m = max(1, len(left) // 3)
            a, b = left[:m], left[m : 2 * m]
            either = a ^ b
            if len(left) == 2:
                left, carry = either, a & b
            else:
                c = left[2 * m : 3 * m]
                carry = a & b | either & c
                left = np.concatenate([either ^ c, left[3 * m :]])
            carried.append(carry)
        yield left[0] if len(left) else None
        t += 1


def best_rows(digits: np.ndarray, alive: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the k rows with the largest sums (all, if fewer), from the most significant digit downward."""
    sure, tied = np.zeros_like(alive), alive
    for digit in digits[::-1]:
        ahead = tied & digit
        n = int(np.bitwise_count(sure | ahead).sum())
        if n > k:
            tied = ahead
        else:
            sure, tied = sure | ahead, tied & ~digit
            if n == k:
                break
    chosen = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
    boundary = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))
    return np.concatenate([chosen, boundary[: max(0, k - len(chosen))]])


class Block:
    """One block of the index, ready to score queries."""

    def __init__(self, row: dict) -> None:
        self.n, self.digits, self.width = row["n"], row["digits"], row["width"]
        self.ids = np.frombuffer(row["ids"], dtype=np.int64)
        self.lows = np.frombuffer(row["lows"], dtype=np.int64)
        self.slices = np.frombuffer(row["slices"], dtype=np.uint64).reshape(self.width, self.digits, -(-self.n // 64))
        inside = np.zeros(self.slices.shape[2] * 64, dtype=np.uint8)
        inside[: self.n] = 1
        self.inside = np.packbits(inside, bitorder="little").view(np.uint64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
        """Ids and scores of the k best rows but the query's own."""
        query = np.pad(query[: self.width], (0, max(0, self.width - len(query))))
        size = np.abs(query)
        # a negative component counts how far a row is below the largest value: the same bitmaps, inverted
        inverted = np.where(query < 0, _ONES, np.uint64(0))
        most = int(size.max(initial=0)).bit_length() + self.digits - 1
        maps = []
        for t in range(most):
            picked = [(np.flatnonzero(size >> (t - d) & 1), d) for d in range(min(self.digits, t + 1))]
            maps.append(np.concatenate([self.slices[a, d] ^ inverted[a, None] for a, d in picked]))
        empty = np.zeros_like(self.inside)
        digits = np.array([empty if x is None else x for x in _add(maps)] or [empty])
        alive = self.inside.copy()
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            alive[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        rows = best_rows(digits, alive, k)
        top = (1 << self.digits) - 1
        shift = sum(int(q) * int(low) - (top * -int(q) if q < 0 else 0) for q, low in zip(query, self.lows))
        bits = digits[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        return self.ids[rows], [shift + sum(1 << t for t in np.flatnonzero(column)) for column in bits.T]


def search(index: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k indexed rows with the largest inner product for every query: (query_id, rank, id, score).

    Ties go to the smaller id. ``queries`` has vectors as the indexed table has them.
    """
    wanted = whole_vectors(queries, scale, id_col, vector_col)
    chunks = max(1, -(-wanted.count() // CHUNK_QUERIES))
    blocks = index.agg(F.coalesce(F.max("block"), F.lit(0)) + 1).first()[0]

    def each(n: int):
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    asked = (
        wanted.groupBy(F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"))
        .agg(F.collect_list(F.struct("id", "v")).alias("queries"))
        .withColumn("block", each(blocks))
    )
    pairs = index.withColumn("chunk", each(chunks)).join(asked.hint("merge"), ["block", "chunk"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                block = Block(row.drop_columns(["queries"]).to_pylist()[0])
                asked = row["queries"].flatten()
                for query_id, query in zip(asked.field("id").to_numpy(), matrix(asked.field("v"))):
                    ids, scores = block.search(int(query_id), query, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores, pa.int64())], ["query_id", "id", "score"]
                    )

    found = pairs.mapInArrow(answer, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
