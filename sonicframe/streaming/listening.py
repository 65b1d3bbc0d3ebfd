"""Tables kept current while listening events arrive: clean events, and who played what.

Every table is merged batch by batch, and merging a batch again changes nothing. So a run that stops
anywhere goes on with the batch it was at, and neither the arrival order nor the batches' limits show.
An event delivered several times counts as its copy with the smallest ``received_at``, also when that one
arrives last and names another track or user.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.operators import events
from sonicframe.session import scratch_location
from sonicframe.sources import merged_table, tables

EVENT_SCHEMA = (
    "event_id bigint, ts timestamp, received_at timestamp, user_id bigint, session_id bigint, track_id bigint, "
    "event_type string, ms_played bigint, device string, country string"
)
#: Ids rise with time, so a batch of new events falls in few runs of ids; re-deliveries add a few more.
EVENTS_PER_PART = 1_000_000
EVENT_PARTS = 4096
#: One row per event and user: the track, if the event is a play of one.
PLAY_SCHEMA = "user_id bigint, event_id bigint, received_at timestamp, track_id bigint"
USER_PARTS = 16


def event_part() -> Column:
    """The part of an event in the clean table. Ids of any kind work; the number of parts is limited."""
    return F.pmod(F.floor(F.col("event_id") / EVENTS_PER_PART), F.lit(EVENT_PARTS))


def user_part() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS))


def merge_events(batch: DataFrame, location: str) -> list[int]:
    """Merge a batch of events of known types into the clean table; returns the parts rewritten."""
    return merged_table.merge(
        batch, os.path.join(location, "clean"), event_part(), EVENT_SCHEMA, lambda stored, new: events.earliest_copy(stored.unionByName(new))
    )


def stored_events(spark: SparkSession, location: str) -> DataFrame:
    """The clean table as of the last complete merge, one row per event."""
    return merged_table.read(spark, os.path.join(location, "clean"), EVENT_SCHEMA)


def merge_plays(batch: DataFrame, location: str) -> DataFrame:
    """Merge a batch of events into the table of plays by user, and return the users that it concerns.

    Call it before ``merge_events``: an event that turns out to be another user's is taken back from
    the user it was stored for.
    """
    stored = merged_table.read_beside(batch, os.path.join(location, "clean"), event_part(), EVENT_SCHEMA)
    earlier = stored.join(batch.select("event_id").distinct(), "event_id", "left_semi")
    now = events.earliest_copy(earlier.unionByName(batch))
    played = F.when(F.col("event_type").isin(*events.PLAY_TYPES), F.col("track_id"))
    rows = now.select("user_id", "event_id", "received_at", played.alias("track_id"))
    moved = earlier.select("event_id", F.col("user_id").alias("was")).join(rows, "event_id").where("was <> user_id")
    rows = rows.unionByName(moved.select(F.col("was").alias("user_id"), "event_id", "received_at", F.lit(None).cast("bigint").alias("track_id")))
    rows = tables.persist_and_reload(rows, scratch_location(batch.sparkSession, "plays_of_batch"))
    merged_table.merge(rows, os.path.join(location, "plays"), user_part(), PLAY_SCHEMA, _first_delivery)
    return rows.select("user_id").distinct()


def _first_delivery(stored: DataFrame, new: DataFrame) -> DataFrame:
    both = stored.unionByName(new).groupBy("user_id", "event_id")
    first = both.agg(F.min_by(F.struct("received_at", "track_id"), F.struct("received_at", F.col("track_id").isNotNull())).alias("e"))
    return first.select("user_id", "event_id", "e.received_at", "e.track_id")


def played_tracks(users: DataFrame, location: str) -> DataFrame:
    """Distinct (user_id, track_id) that the given users played, read from their parts only."""
    plays = merged_table.read_beside(users, os.path.join(location, "plays"), user_part(), PLAY_SCHEMA)
    return plays.where(F.col("track_id").isNotNull()).join(users, "user_id", "left_semi").select("user_id", "track_id").distinct()
