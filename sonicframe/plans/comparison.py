"""The recommenders side by side: each learns from listening before a split and is scored on what came after."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sonicframe.operators import collaborative, evaluation, events, next_tracks
from sonicframe.plans import activity, recommend
from sonicframe.session import scratch_location
from sonicframe.sources import tables

LISTED = 10
LIST_SCHEMA = "user_id bigint, rank int, track_id bigint"


def popular_unplayed(train: DataFrame, catalogue: DataFrame, users: DataFrame, k: int = LISTED) -> DataFrame:
    """For each of ``users``, the k most popular tracks that they have not played: ``user_id, rank, track_id``.

    Someone who played p tracks finds k new ones among the first k + p, so as many places are looked up.
    """
    ranked = events.popularity(train, catalogue).select("track_id", F.col("rank").alias("place"))
    played = events.played_tracks(train)
    known = played.groupBy("user_id").agg(F.count(F.lit(1)).alias("p"))
    asked = users.join(known, "user_id", "left").select(
        "user_id", F.explode(F.sequence(F.lit(1), (F.lit(k) + F.coalesce("p", F.lit(0))).cast("int"))).alias("place")
    )
    new = asked.join(ranked, "place").join(played, ["user_id", "track_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy("place")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "track_id")


def recommendation_lists(spark: SparkSession, tables_dir: str, train: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Up to ten tracks per user by every method, learned from the events in ``train`` alone."""
    vectors = recommend.serving_index(spark, tables_dir).vectors
    played = events.played_tracks(train)
    taste = activity.taste_vectors(played, activity.track_files(vectors))
    seen = collaborative.observations(events.interactions(train))
    lists = {
        "popularity": popular_unplayed(train, tables.read_table(spark, tables_dir, "raw_tracks"), users),
        "content": activity.recommend_from_taste(taste, played, vectors, LISTED),
        "session": next_tracks.recommend_next(train, LISTED),
    }
    if seen.isEmpty():
        return lists | {"collaborative": spark.createDataFrame([], LIST_SCHEMA)}
    return lists | {"collaborative": collaborative.recommend_unplayed(collaborative.fit(seen), seen, LISTED)}


def score_lists(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Accuracy, users served and variety of one method's lists, a row per cutoff."""
    mine = lists.join(relevant.select("user_id").distinct(), "user_id", "left_semi")
    reach = mine.agg(
        F.count_distinct("user_id").alias("served"),
        *(F.count_distinct(F.when(F.col("rank") <= k, F.col("track_id"))).alias(f"tracks_{k}") for k in evaluation.CUTOFFS),
    ).first()
    tracks = F.create_map(*(F.lit(x) for k in evaluation.CUTOFFS for x in (k, reach[f"tracks_{k}"])))
    return evaluation.evaluate(lists, relevant).select(
        "k", "users", F.lit(reach["served"]).cast("bigint").alias("served"), "precision", "recall", "ndcg",
        tracks[F.col("k")].cast("bigint").alias("distinct_tracks"),
    )


def recommender_comparison(spark: SparkSession, tables_dir: str, split: str = activity.SPLIT, out: str | None = None) -> DataFrame:
    """Which recommender serves listeners best? Popularity, sound, sessions and collaborative filtering compared.

    Every method's lists and the comparison are stored under ``out``.
    """
    location = out or scratch_location(spark, "recommender_comparison")
    clean = tables.persist_and_reload(activity.clean_event_table(spark, tables_dir), os.path.join(location, "events"))
    relevant = tables.persist_and_reload(evaluation.relevant_tracks(clean, split), os.path.join(location, "relevant"))
    train = evaluation.training_events(clean, split)
    result = None
    for method, lists in recommendation_lists(spark, tables_dir, train, relevant.select("user_id").distinct()).items():
        stored = tables.persist_and_reload(lists.select("user_id", "rank", "track_id"), os.path.join(location, "lists", method))
        scored = score_lists(stored, relevant).select(F.lit(method).alias("method"), "*")
        result = scored if result is None else result.unionByName(scored)
    return tables.persist_and_reload(result, os.path.join(location, "comparison"))
