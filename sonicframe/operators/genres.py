"""Genre tree operators: resolving every genre to its top-level genre, and genre roll-ups.

Roots are found by pointer doubling: each round joins every open genre's current ancestor to that
ancestor's own state, which doubles the resolved path, so a tree of depth D needs about log2(D)
rounds of a self-join, whatever the table size. A walk that reaches an unknown parent or revisits
a genre marks every genre on it as broken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe.session import cut_lineage

MAX_ROUNDS = 64
GENRE_LIST = T.ArrayType(T.StructType([T.StructField("genre_id", T.StringType())]))


def resolve_roots(genres: DataFrame) -> DataFrame:
    """``genre_id, root_id, depth, path`` (path from the root down to the genre; nulls when broken)."""
    g = genres.select("genre_id", "parent_id")
    state = g.select(
        F.col("genre_id").alias("g"),
        F.when(F.col("parent_id") == 0, F.col("genre_id")).otherwise(F.col("parent_id")).alias("a"),
        F.when(F.col("parent_id") == 0, F.array(F.col("genre_id")))
        .otherwise(F.array(F.col("parent_id"), F.col("genre_id")))
        .alias("p"),
        F.when(F.col("parent_id") == 0, F.lit("done")).otherwise(F.lit("open")).alias("st"),
    )
    state = cut_lineage(state)
    for _ in range(MAX_ROUNDS):
        if state.where(F.col("st") == "open").isEmpty():
            break
        nxt = state.select(F.col("g").alias("a"), F.col("a").alias("a2"), F.col("p").alias("p2"), F.col("st").alias("st2"))
        j = state.join(nxt, "a", "left")
        is_open = F.col("st") == "open"
        merged_p = F.concat(F.col("p2"), F.slice(F.col("p"), 2, 1 << 30))
        broken = F.col("st2").isNull() | (F.col("st2") == "bad")
        new_p = F.when(is_open & ~broken, merged_p).otherwise(F.col("p"))
        revisits = F.size(F.array_distinct(new_p)) < F.size(new_p)
        new_st = (
            F.when(~is_open, F.col("st"))
            .when(broken, F.lit("bad"))
            .when(revisits, F.lit("bad"))
            .otherwise(F.col("st2"))
        )
        state = cut_lineage(
            j.select(
                "g",
                F.when(is_open & ~broken, F.col("a2")).otherwise(F.col("a")).alias("a"),
                new_p.alias("p"),
                new_st.alias("st"),
            )
        )
    else:
        raise RuntimeError("genre walk did not converge")
    ok = F.col("st") == "done"
    return state.select(
        F.col("g").alias("genre_id"),
        F.when(ok, F.col("a")).alias("root_id"),
        F.when(ok, F.size("p") - 1).cast("int").alias("depth"),
        F.when(ok, F.col("p")).alias("path"),
    )


def track_genre_ids(tracks: DataFrame) -> DataFrame:
    """``track_id, genre_id`` pairs parsed from the JSON ``track_genres`` lists; unparsable values add none."""
    parsed = tracks.select("track_id", F.from_json("track_genres", GENRE_LIST).alias("gs"))
    exploded = parsed.select("track_id", F.explode_outer("gs").alias("x")).where(F.col("x").isNotNull())
    ids = exploded.select("track_id", F.col("x.genre_id").alias("gid")).where(F.col("gid").rlike(r"^[0-9]{1,18}\z"))
    return ids.select("track_id", F.col("gid").cast("bigint").alias("genre_id")).distinct()


def track_roots(tracks: DataFrame, roots: DataFrame) -> DataFrame:
    """Distinct ``track_id, root_id`` over all metadata rows; genres missing from the tree add none."""
    known = roots.where(F.col("root_id").isNotNull()).select("genre_id", "root_id")
    return track_genre_ids(tracks).join(known, "genre_id", "inner").select("track_id", "root_id").distinct()


def genre_track_counts(genres: DataFrame, tracks: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Per root genre: distinct tracks having it and clean play/complete events of those tracks.

    Events are counted per track before the join, so a track holding a large share of all events
    costs one row, not a skewed join partition.
    """
    roots = resolve_roots(genres)
    tr = track_roots(tracks, roots)
    plays_per_track = (
        clean_events.where(F.col("event_type").isin("play", "complete") & F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    per_root = tr.join(plays_per_track, "track_id", "left").groupBy("root_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum(F.coalesce("plays", F.lit(0))).alias("plays")
    )
    top = genres.where(F.col("parent_id") == 0).select("genre_id", "genre_title")
    return top.join(per_root.withColumnRenamed("root_id", "genre_id"), "genre_id", "left").select(
        "genre_id",
        "genre_title",
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
    )
