"""Scores of tracks for listening sessions: the sum of a track's similarities to those heard in a session.

Nearly every track has some similarity to nearly every session, so rows of sessions and tracks would outgrow any
disk. The similarities are dealt into blocks by the track to recommend; each block meets all sessions and
returns only tracks that can be among the best of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.session import ship_package

#: Similarities in one block, and the fewest blocks, so that small tables are scored in parallel too.
BLOCK_ROWS = 4_000_000
LEAST_BLOCKS = 16
#: Similarities added up at a time.
AT_ONCE = 2_000_000

_COLUMNS = ("block", "kind", "one", "two", "x", "y", "tracks")
_SIMILAR, _PLAYED, _SESSION = range(3)
_FOUND = "user_id bigint, session_id bigint, track_id bigint, score double"


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one after the other."""
    return np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)


def _position(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in sorted ``values``, and which of them do."""
    at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
    return at, (values[at] == wanted if len(values) else np.zeros(len(wanted), bool))


class _Block:
    """The similarities of one block's tracks and who played these tracks."""

    def __init__(self, similar: list[tuple], played: list[tuple], k: int, tie: float) -> None:
        track, following, similarity = (np.concatenate(c) for c in zip(*similar))
        self.k, self.tie = k, tie
        self.tracks, track = np.unique(track, return_inverse=True)
        self.next, following = np.unique(following, return_inverse=True)
        order = np.lexsort((-similarity, track))
        self.following, self.similarity = following[order], similarity[order]
        # Ascending within a track from its most similar neighbour on, and from track to track.
        self.falling = 2.0 * track[order] - self.similarity
        self.first = np.searchsorted(track[order], np.arange(len(self.tracks)))
        pairs = track * len(self.next) + following
        order = np.argsort(pairs)
        self.pairs, self.by_pair = pairs[order], similarity[order]
        user, item = (np.concatenate(c) for c in zip(*played)) if played else (np.array([], np.int64),) * 2
        at, here = _position(self.next, item)
        self.players, user = np.unique(user[here], return_inverse=True)
        self.had = np.sort(user * len(self.next) + at[here])

    def score(self, users: np.ndarray, reached: np.ndarray, least: np.ndarray, heard: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
        """Row of the session, track and score of all tracks that may be among the k best."""
        row = np.repeat(np.arange(len(users)), n)
        track, here = _position(self.tracks, heard)
        row, track = row[here], track[here]
        start = self.first[track]
        count = np.maximum(np.searchsorted(self.falling, 2.0 * track - least[row] + self.tie, "right") - start, 0)
        ends = np.append(self.first[1:], len(self.falling))[track]
        count = np.minimum(count, ends - start)
        # Cut between sessions, where so many similarities have come together.
        part = np.cumsum(np.bincount(row, count, len(users))) // AT_ONCE
        for p in np.unique(part):
            mine = part[row] == p
            yield self._best(row[mine], track[mine], start[mine], count[mine], users, reached, least, n)

    def _best(self, row, track, start, count, users, reached, least, n) -> tuple:
        at, width = _ranges(start, count), len(self.next)
        pairs, which = np.unique(np.repeat(row, count) * width + self.following[at], return_inverse=True)
        known, met = np.bincount(which, self.similarity[at], len(pairs)), np.bincount(which, minlength=len(pairs))
        who, item = pairs // width, pairs % width
        player, plays = _position(self.players, users[who])
        most = known + (n[who] - met) * least[who]
        able = (most >= reached[who] - self.tie) & ~(plays & _position(self.had, player * width + item)[1])
        who, item, known, most = who[able], item[able], known[able], most[able]
        order = np.lexsort((-known, who))
        who, item, known, most = who[order], item[order], known[order], most[order]
        begin = np.searchsorted(who, who, "left")
        kth = begin + self.k - 1
        full = kth < np.searchsorted(who, who, "right")
        able = ~full | (most >= known[np.where(full, kth, 0)] - self.tie)
        who, item = who[able], item[able]
        # All similarities of the tracks that remain, also the small ones.
        first, last = np.searchsorted(row, who, "left"), np.searchsorted(row, who, "right")
        at, here = _position(self.pairs, track[_ranges(first, last - first)] * width + np.repeat(item, last - first))
        scores = np.bincount(np.repeat(np.arange(len(who)), last - first), np.where(here, self.by_pair[at], 0.0), len(who))
        return who, self.next[item], scores


def session_scores(now: DataFrame, bounds: DataFrame, similar: DataFrame, played: DataFrame, k: int, tie: float) -> DataFrame:
    """``user_id, session_id, track_id, score`` of each session's k best unplayed tracks and a few more.

    ``now`` holds ``user_id, session_id, track_id``, ``similar`` ``track_id, next, similarity``, and ``played``
    ``user_id, next``. ``bounds`` has for every user a score ``reached`` by k unplayed tracks, or 0, and the
    ``least`` similarity to look up first: at most ``reached`` by the number of tracks in the session.
    """
    ship_package(now.sparkSession)
    blocks = max(LEAST_BLOCKS, -(-similar.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("next"), F.lit(blocks)).cast("int")
    # Empty lists, not null ones: while a batch is filled, each row goes through all null lists at its end again.
    nothing, none = F.lit(None).cast("double"), F.array().cast("array<bigint>")
    sessions = now.groupBy("user_id", "session_id").agg(F.collect_list("track_id").alias("tracks")).join(bounds, "user_id")
    rows = (
        similar.select(block, F.lit(_SIMILAR), "track_id", "next", "similarity", nothing, none),
        played.select(block, F.lit(_PLAYED), "user_id", "next", nothing, nothing, none),
        sessions.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), F.lit(_SESSION), "user_id", "session_id", "reached", "least", "tracks"),
    )
    dealt = rows[0].toDF(*_COLUMNS).union(rows[1].toDF(*_COLUMNS)).union(rows[2].toDF(*_COLUMNS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, kept, ready = None, ([], []), None
        for batch in batches:
            key = batch["block"].to_numpy() * 3 + batch["kind"].to_numpy()
            for value in np.unique(key):
                begin, end = np.searchsorted(key, [value, value + 1])
                part = batch.slice(begin, end - begin)
                at, kind = divmod(int(value), 3)
                if at != number:
                    number, kept, ready = at, ([], []), None
                one, two = part["one"].to_numpy(), part["two"].to_numpy()
                if kind == _SIMILAR:
                    kept[0].append((one, two, part["x"].to_numpy()))
                elif kind == _PLAYED:
                    kept[1].append((one, two))
                elif kept[0] or ready:
                    if not ready:
                        ready, kept = _Block(*kept, k, tie), ([], [])
                    n = part["tracks"].value_lengths().to_numpy()
                    for who, track, scores in ready.score(one, part["x"].to_numpy(), part["y"].to_numpy(), part["tracks"].flatten().to_numpy(), n):
                        yield pa.record_batch([pa.array(v) for v in (one[who], two[who], track, scores)], ["user_id", "session_id", "track_id", "score"])

    return dealt.repartition(4 * blocks, "block").sortWithinPartitions("block", "kind").mapInArrow(score, _FOUND)
