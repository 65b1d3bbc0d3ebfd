"""The items with the largest inner products for every user, without those that a user already has.

Users are dealt into groups. Every group sees the items from the longest vector to the shortest: a product
is at most the product of both lengths, so a user is done once no later item can reach the k best found.
What a user has is taken out before ranking, so that one of many possessions needs no longer list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.session import ship_package

#: Users scored together, and items that they are scored against at a time.
GROUP_USERS = 8192
BLOCK_ITEMS = 1024
#: Products are computed in single precision; lengths are compared with this much room.
ROOM = 1.0001

_BLOCKS = "length float, ids array<int>, vectors array<float>"
_FOUND = "user int, item int, score double, rank int"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted items packed into rows of up to BLOCK_ITEMS, each with the length of its longest vector."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ITEMS):
            part = batch.slice(start, BLOCK_ITEMS)
            rows = [part["length"].slice(0, 1), [part["id"].to_pylist()], [part["features"].flatten().to_pylist()]]
            types = (pa.float32(), pa.list_(pa.int32()), pa.list_(pa.float32()))
            yield pa.record_batch([pa.array(r, t) for r, t in zip(rows, types)], ["length", "ids", "vectors"])


class _Group:
    """The users of one group with the k best items that each has met so far."""

    def __init__(self, rows: list[tuple], k: int) -> None:
        self.k = k
        self.users = np.array([ids[0] for ids, _, _ in rows], np.int32)
        self.vectors = np.stack([v for _, v, _ in rows])
        self.lengths = np.linalg.norm(self.vectors, axis=1) * ROOM
        owner = np.repeat(np.arange(len(rows)), [len(had) for _, _, had in rows])
        items = np.concatenate([had for _, _, had in rows])
        order = np.argsort(items, kind="stable")
        self.had_items, self.had_by = items[order], owner[order]
        self.scores = np.full((len(rows), k), -np.inf, np.float32)
        self.items = np.full((len(rows), k), -1, np.int32)

    def meet(self, length: float, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Rank a block of items for all users whose list it may still change."""
        open_ = np.flatnonzero(self.lengths * length >= self.scores[:, -1])
        if not len(open_):
            return
        place = np.full(len(self.users), -1)
        place[open_] = np.arange(len(open_))
        scores = self.vectors[open_] @ vectors.reshape(len(ids), -1).T
        first, last = np.searchsorted(self.had_items, ids, "left"), np.searchsorted(self.had_items, ids, "right")
        counts = last - first
        column = np.repeat(np.arange(len(ids)), counts)
        row = place[self.had_by[np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)]]
        scores[row[row >= 0], column[row >= 0]] = -np.inf
        least = self.scores[open_, -1]
        new = np.flatnonzero(np.isneginf(least))
        if len(new) and len(ids) > self.k:
            least[new] = np.partition(scores[new], -self.k, axis=1)[:, -self.k]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        self._merge(open_[row], ids[column], scores[row, column])

    def _merge(self, row: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(row)
        row = np.concatenate([row, np.repeat(changed, self.k)])
        items = np.concatenate([items, self.items[changed].ravel()])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        order = np.lexsort((items, -scores, row))
        row, items, scores = row[order], items[order], scores[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row, "left")
        best = rank < self.k
        self.scores[row[best], rank[best]] = scores[best]
        self.items[row[best], rank[best]] = items[best]

    def found(self) -> pa.RecordBatch:
        row, rank = np.nonzero(self.scores > -np.inf)
        values = (self.users[row], self.items[row, rank], self.scores[row, rank].astype(np.float64), (rank + 1).astype(np.int32))
        return pa.record_batch([pa.array(v) for v in values], ["user", "item", "score", "rank"])


def _lists(column: pa.Array) -> list[np.ndarray]:
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(flat, ends[:-1])


def top_products(users: DataFrame, items: DataFrame, had: DataFrame, k: int) -> DataFrame:
    """``user, item, score, rank`` of the k largest products per user; ties go to the smaller item.

    ``users`` and ``items`` hold ``id, features`` as MLlib's models keep them, ``had`` the pairs ``user, item`` to
    leave out.
    """
    ship_package(users.sparkSession)
    groups = -(-users.count() // GROUP_USERS) or 1
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda s, x: s + x * x)).cast("float")
    sorted_items = items.select("id", "features", length.alias("length")).orderBy(F.col("length").desc())
    none = F.array().cast("array<int>")
    blocks = sorted_items.mapInArrow(_blocks, _BLOCKS).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(1).alias("kind"), "length", "ids", "vectors", none.alias("had")
    )
    owned = had.groupBy("user").agg(F.collect_set("item").alias("had"))
    asking = users.join(owned, users["id"] == owned["user"], "left").select(
        F.pmod("id", F.lit(groups)).cast("int").alias("group"), F.lit(0).alias("kind"), F.lit(0.0).cast("float").alias("length"),
        F.array("id").alias("ids"), F.col("features").alias("vectors"), F.coalesce("had", none).alias("had"),
    )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, group = None, [], None
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("group", "kind", "length")), *(_lists(batch[c]) for c in ("ids", "vectors", "had")))
            for at, kind, longest, ids, vectors, mine in rows:
                if at != number:
                    if group:
                        yield group.found()
                    number, waiting, group = at, [], None
                if kind == 0:
                    waiting.append((ids, vectors, mine))
                elif waiting:
                    group, waiting = _Group(waiting, k), []
                if kind and group:
                    group.meet(longest, ids, vectors)
        if group:
            yield group.found()

    dealt = asking.unionByName(blocks).repartition(4 * groups, "group").sortWithinPartitions("group", "kind", F.col("length").desc())
    return dealt.mapInArrow(rank, _FOUND)
