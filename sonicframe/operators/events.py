"""Listening-activity operators: cleaning play events and deriving implicit feedback from them.

Every per-track or per-user count is a partial aggregate, so a track carrying a large share of all
events (the hot head of the popularity curve) is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.operators.ranking import global_rank

EVENT_TYPES = ("play", "complete", "skip", "pause", "like", "seek")
PLAY_TYPES = ("play", "complete")
# Device clocks reading earlier than this are wrong.
CLOCK_FLOOR = "2000-01-01T00:00:00Z"
CLEAN_COLUMNS = (
    "event_id", "ts", "received_at", "user_id", "session_id", "track_id", "event_type", "ms_played",
    "device", "country", "clock_error", "in_catalog",
)


def normalize(events: DataFrame) -> DataFrame:
    """Trim spaces and lower-case ``event_type``; a negative ``ms_played`` becomes null."""
    return events.withColumn("event_type", F.lower(F.trim(F.col("event_type")))).withColumn(
        "ms_played", F.when(F.col("ms_played") >= 0, F.col("ms_played"))
    )


def known_type() -> F.Column:
    return F.col("event_type").isin(*EVENT_TYPES)


def earliest_copy(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy with the smallest ``received_at`` (a partial aggregate)."""
    cols = [c for c in events.columns if c != "event_id"]
    best = events.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("e"))
    return best.select("event_id", *[F.col(f"e.{c}").alias(c) for c in cols])


def catalog_ids(tracks: DataFrame) -> DataFrame:
    return tracks.select("track_id").where(F.col("track_id").isNotNull()).distinct()


def annotate(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``clock_error`` and ``in_catalog`` to deduplicated, normalized events."""
    ids = catalog_ids(tracks).withColumn("_cat", F.lit(True))
    clock = (F.col("ts") < F.lit(CLOCK_FLOOR).cast("timestamp")) | (F.col("ts") > F.col("received_at") + F.expr("INTERVAL 1 DAY"))
    joined = events.join(ids, "track_id", "left")
    return joined.select(
        "event_id", "ts", "received_at", "user_id", "session_id", "track_id", "event_type", "ms_played",
        "device", "country", clock.alias("clock_error"), F.coalesce("_cat", F.lit(False)).alias("in_catalog"),
    )


def unique_events(events: DataFrame) -> DataFrame:
    """Events of known types, one row each, without the flags of the clean table."""
    return earliest_copy(normalize(events).where(known_type()))


def clean_events(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """The clean event table: known types only, one row per event, flags attached."""
    return annotate(unique_events(events), tracks)


def quarantined_events(events: DataFrame) -> DataFrame:
    """Rows whose normalized event type is unknown, with the type as received."""
    return (
        events.withColumn("raw_event_type", F.col("event_type"))
        .transform(normalize)
        .where(~known_type() | F.col("event_type").isNull())
        .withColumn("error", F.lit("unknown_event_type"))
    )


def interactions(clean: DataFrame) -> DataFrame:
    """Implicit feedback per (user, track): counts, listening time and first/last event time."""
    et = F.col("event_type")
    return (
        clean.where(F.col("track_id").isNotNull())
        .groupBy("user_id", "track_id")
        .agg(
            F.count(F.when(et.isin(*PLAY_TYPES), 1)).alias("plays"),
            F.count(F.when(et == "complete", 1)).alias("completes"),
            F.count(F.when(et == "skip", 1)).alias("skips"),
            F.count(F.when(et == "like", 1)).alias("likes"),
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum("ms_played"), F.lit(0)).cast("bigint").alias("ms_played"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def popularity(unique: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per track: plays, distinct listeners, likes, skips, skip rate and a dense, tie-free rank.

    Listeners are counted after a per-(track, user) reduction, so the distinct count never holds a
    hot track's raw events in one task; the catalogue joins one row per track. The rank is a distributed global order (no single-task window).
    """
    et = F.col("event_type")
    per_user = (
        unique.where(F.col("track_id").isNotNull())
        .groupBy("track_id", "user_id")
        .agg(
            F.count(F.when(et.isin(*PLAY_TYPES), 1)).alias("plays"),
            F.count(F.when(et == "like", 1)).alias("likes"),
            F.count(F.when(et == "skip", 1)).alias("skips"),
        )
    )
    per_track = per_user.groupBy("track_id").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count(F.when(F.col("plays") > 0, 1)).alias("listeners"),
        F.sum("likes").cast("bigint").alias("likes"),
        F.sum("skips").cast("bigint").alias("skips"),
    )
    denom = F.col("plays") + F.col("skips")
    known = catalog_ids(tracks).withColumn("in_catalog", F.lit(True))
    flagged = per_track.join(known, "track_id", "left").withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False)))
    with_rate = flagged.withColumn("skip_rate", F.when(denom > 0, F.col("skips") / denom))
    ranked = global_rank(with_rate, [F.col("plays").desc(), F.col("track_id")])
    return ranked.select("track_id", "in_catalog", "plays", "listeners", "likes", "skips", "skip_rate", "rank")


def sessions(clean: DataFrame) -> DataFrame:
    """One row per (user, session): when it began and ended, how it ended, and what was heard in it.

    Times and the last event leave out events with a clock error; they are null where no other is left.
    """
    et = F.col("event_type")
    sound = F.when(~F.col("clock_error"), F.struct("ts", "event_id", "event_type", "track_id"))
    keys = ["user_id", "session_id"]
    # Tracks are made distinct by a partial step per track, so that a session of any length stays small.
    per_track = clean.groupBy(*keys, "track_id").agg(
        F.min(sound["ts"]).alias("start_ts"), F.max(sound).alias("last"), F.count(F.lit(1)).alias("events"),
        *(F.count(F.when(et.isin(*types), 1)).alias(name)
          for name, types in (("plays", PLAY_TYPES), ("completes", ["complete"]), ("skips", ["skip"]))),
    )
    heard = F.when((F.col("plays") > 0) & F.col("track_id").isNotNull(), 1)
    per_session = per_track.groupBy(*keys).agg(
        F.min("start_ts").alias("start_ts"), F.max("last").alias("last"), F.count(heard).alias("tracks_played"),
        *(F.sum(c).cast("bigint").alias(c) for c in ("events", "plays", "completes", "skips")),
    )
    return per_session.select(
        *keys, "start_ts", F.col("last.ts").alias("end_ts"), F.col("last.event_type").alias("last_event_type"),
        F.col("last.track_id").alias("last_track_id"), "events", "plays", "tracks_played", "completes", "skips",
        F.when(F.col("plays") > 0, F.col("completes") / F.col("plays")).alias("share_completed"),
    )


def played_tracks(clean: DataFrame) -> DataFrame:
    """Distinct (user_id, track_id) of play and complete events with a track."""
    return (
        clean.where(F.col("event_type").isin(*PLAY_TYPES) & F.col("track_id").isNotNull())
        .select("user_id", "track_id")
        .distinct()
    )
