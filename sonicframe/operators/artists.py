"""Artists as listeners know them: entries of one name merged, and artists compared by shared listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.operators import events, overlap
from sonicframe.session import scratch_location
from sonicframe.sources import tables


def merge_artists(artists: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every artist id of either table with the id it is merged into: ``artist_id, merged_id, artist_name``.

    Ids are one artist when their names agree without spaces at both ends and in lower case; the
    smallest id stands for them. Ids without a name stay on their own. ``artist_name`` is the name
    stored for ``merged_id``, or null.
    """
    named = artists.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    known = named.withColumn("name", F.lower(F.trim("artist_name")))
    first = known.where(F.col("name") != "").groupBy("name").agg(F.min(F.struct("artist_id", "artist_name")).alias("first"))
    merged = known.join(first, "name", "left").select(
        "artist_id", F.coalesce("first.artist_id", "artist_id").alias("merged_id"),
        F.when(F.col("first").isNotNull(), F.col("first.artist_name")).otherwise(F.col("artist_name")).alias("artist_name"),
    )
    elsewhere = tracks.select("artist_id").where(F.col("artist_id").isNotNull()).distinct().join(named, "artist_id", "left_anti")
    return merged.unionByName(elsewhere.select("artist_id", F.col("artist_id").alias("merged_id"), F.lit(None).cast("string").alias("artist_name")))


def similar_artists(clean: DataFrame, tracks: DataFrame, merged: DataFrame, k: int = 10) -> DataFrame:
    """The k artists that share most listeners with each artist, by ``overlap``'s similarity.

    A track belongs to the artists of all its metadata rows; a listener played or completed a track.
    """
    owners = tracks.join(merged, "artist_id").select("track_id", F.col("merged_id").alias("artist_id")).distinct()
    # Plays are first made distinct per track, so a hit track joins one row per listener.
    listeners = events.played_tracks(clean).join(owners, "track_id").select("user_id", "artist_id").distinct()
    listeners = tables.persist_and_reload(listeners, scratch_location(clean.sparkSession, "artist_listeners"))
    top = overlap.best(overlap.similar_items(listeners, ["user_id"], "artist_id"), ["artist_id"], "similarity", "other", k)
    names = merged.where("artist_id = merged_id").select("artist_id", "artist_name")
    return top.join(names, "artist_id").join(
        names.select(F.col("artist_id").alias("other"), F.col("artist_name").alias("similar_name")), "other"
    ).select("artist_id", "artist_name", "rank", F.col("other").alias("similar_id"), "similar_name", "shared", "similarity")
