"""What to play next: tracks that other sessions combine with those of a user's current session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.operators import events, overlap
from sonicframe.operators.session_scores import session_scores
from sonicframe.session import scratch_location
from sonicframe.sources import tables

#: So many neighbours of each track give the first bound of the scores.
STRONGEST = 50
#: Similarities are looked up from this share of the mean that a track needs; a smaller one leaves fewer tracks to score.
SHARE = 0.5
#: Scores that are closer than this may be ties once rounded.
TIE = 2 * 10.0**-overlap.DECIMALS


def session_tracks(clean: DataFrame) -> DataFrame:
    """Distinct (user_id, session_id, track_id) of play and complete events with a track."""
    heard = clean.where(F.col("event_type").isin(*events.PLAY_TYPES) & F.col("track_id").isNotNull())
    return heard.select("user_id", "session_id", "track_id").distinct()


def current_sessions(clean: DataFrame) -> DataFrame:
    """Each user's current session: the latest to end among those with a track; ties go to the larger id."""
    known = events.sessions(clean).where((F.col("tracks_played") > 0) & F.col("end_ts").isNotNull())
    return known.groupBy("user_id").agg(F.max(F.struct("end_ts", "session_id"))["session_id"].alias("session_id"))


def kept_table(df: DataFrame, name: str) -> DataFrame:
    return tables.persist_and_reload(df, scratch_location(df.sparkSession, name))


def score_bounds(now: DataFrame, similar: DataFrame, played: DataFrame, k: int) -> DataFrame:
    """For every current session a score that k unplayed tracks reach at least: ``user_id, reached, least``.

    It comes from the strongest neighbours of the session's tracks, and is 0 where these hold fewer unplayed
    tracks. A track that reaches it has some similarity above ``least``, a share of the mean that it needs.
    """
    strongest = Window.partitionBy("track_id").orderBy(F.col("similarity").desc(), "next")
    first = similar.withColumn("place", F.row_number().over(strongest)).where(F.col("place") <= STRONGEST).drop("place")
    some = now.join(first, "track_id").groupBy("user_id", "next").agg(F.sum("similarity").alias("known"))
    by_known = Window.partitionBy("user_id").orderBy(F.col("known").desc())
    best = some.join(played, ["user_id", "next"], "left_anti").withColumn("place", F.row_number().over(by_known)).where(F.col("place") <= k)
    reached = best.where(F.col("place") == k).select("user_id", F.col("known").alias("reached"))
    sizes = now.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).join(reached, "user_id", "left")
    known = F.coalesce("reached", F.lit(0.0))
    return sizes.select("user_id", known.alias("reached"), (known * SHARE / F.col("n")).alias("least"))


def recommend_next(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k best unplayed tracks for every current session: ``user_id, session_id, rank, track_id, score``.

    A track scores the sum of its similarities to the session's tracks, where tracks are similar if
    sessions hold them together. Tracks the user played in any session are left out.
    """
    heard = kept_table(session_tracks(clean), "session_tracks")
    pairs = overlap.similar_items(heard, ["user_id", "session_id"], "track_id")
    similar = kept_table(pairs.select("track_id", F.col("other").alias("next"), "similarity"), "similar_tracks")
    now = kept_table(heard.join(current_sessions(clean), ["user_id", "session_id"]), "current_sessions")
    played = heard.select("user_id", F.col("track_id").alias("next")).distinct()
    scored = session_scores(now, score_bounds(now, similar, played, k), similar, played, k, TIE)
    return overlap.best(scored, ["user_id"], "score", "track_id", k).select("user_id", "session_id", "rank", "track_id", "score")
