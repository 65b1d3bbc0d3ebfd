"""Streaming jobs: message validation, and streams equal to batch results across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import Window
import pytest
from pyspark.sql import functions as F

from sonicframe.operators import events
from sonicframe.streaming import buffers, listening
from sonicframe.sources import tables

TOPIC = "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary"
T0 = dt.datetime(2026, 3, 1)


def topic_rows(values):
    return [("t", 0, i, T0 + dt.timedelta(seconds=i), 0, None, bytearray(v)) for i, v in enumerate(values)]


def test_buffer_answer_ranks_query_copy_next(spark):
    rows = [(0, 5, "d", [0.4]), (0, 1, "q", [0.1]), (0, 2, "q", [0.1]), (0, 3, "x", [0.1, 0.2]), (1, 9, "z", [2.0])]
    df = spark.createDataFrame(rows, buffers.BUFFER_SCHEMA)
    got = [(r["partition"], r["rank"], r["offset"]) for r in buffers.answer(df, 5).orderBy("partition", "rank").collect()]
    assert got == [(0, 1, 1), (0, 2, 2), (0, 3, 5), (1, 1, 9)]


def _split_table(spark, src_dir, name, parts, order_col):
    """Write a table as several Parquet files so a stream sees several micro-batches."""
    out = tempfile.mkdtemp(prefix="split-")
    df = tables.read_table(spark, src_dir, name)
    bounds = df.select(F.ntile(parts).over(Window.orderBy(order_col)).alias("_p"), "*")
    for p in range(1, parts + 1):
        bounds.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"part{p}"))
        for f in os.listdir(os.path.join(out, f"part{p}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(out, f"part{p}", f), os.path.join(out, f"{name}-{p}.parquet"))
    return out


EVENTS = (
    # made up: event 1 comes again as another user's, event 2 as another track, event 3 as a skip
    [(1, 5, 7, 10, "play"), (2, 5, 7, 11, "play"), (3, 5, 8, 12, "complete"), (4, 5, 8, 10, "like")],
    [(1, 3, 8, 13, "play"), (2, 3, 7, 14, " PLAY"), (3, 3, 8, 12, "skip"), (4, 9, 8, 10, "play"), (2_000_001, 5, 9, 10, "play"), (5, 1, 9, 10, "?")],
)


def _arrival(spark, rows):
    day = dt.datetime(2026, 4, 1)
    full = [(e, day, day + dt.timedelta(hours=h), user, 1, track, kind, None, "x", None) for e, h, user, track, kind in rows]
    return spark.createDataFrame(full, tables.schemas.PLAY_EVENTS)


@pytest.mark.parametrize("order", [[0, 1], [1, 0], [0, 0, 1, 1, 0]], ids=["in order", "reversed", "repeated"])
def test_plays_follow_the_first_delivery_of_an_event(spark, tmp_store, order):
    rewritten = []
    for i in order:
        known = events.unique_events(_arrival(spark, EVENTS[i]))
        listening.merge_plays(known, tmp_store)
        rewritten.append(listening.merge_events(known, tmp_store))
    everyone = spark.createDataFrame([(7,), (8,), (9,)], "user_id bigint")
    assert {tuple(r) for r in listening.played_tracks(everyone, tmp_store).collect()} == {(7, 14), (8, 13), (9, 10)}
    assert listening.stored_events(spark, tmp_store).count() == 5
    assert rewritten[order.index(0)] == [0] and rewritten[order.index(1)] == [0, 2]
