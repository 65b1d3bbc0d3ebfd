"""Offline evaluation of recommendation lists against later listening."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.operators.events import PLAY_TYPES

CUTOFFS = (5, 10)


def relevant_tracks(clean: DataFrame, split: str) -> DataFrame:
    """Per user, tracks first played or completed at or after ``split`` (no clock error): ``user_id, track_id``."""
    s = F.lit(split).cast("timestamp")
    plays = clean.where(F.col("event_type").isin(*PLAY_TYPES) & F.col("track_id").isNotNull())
    after = plays.where((F.col("ts") >= s) & ~F.col("clock_error")).select("user_id", "track_id").distinct()
    before = plays.where(F.col("ts") < s).select("user_id", "track_id").distinct()
    return after.join(before, ["user_id", "track_id"], "left_anti")


def training_events(clean: DataFrame, split: str) -> DataFrame:
    return clean.where(F.col("ts") < F.lit(split).cast("timestamp"))


def evaluate(recs: DataFrame, relevant: DataFrame, cutoffs=CUTOFFS) -> DataFrame:
    """Mean precision, recall and NDCG at each cutoff over users with a relevant track.

    ``recs`` holds ``user_id, rank, track_id``; a track listed twice counts once at its best rank.
    Returns ``k, users, precision, recall, ndcg``.
    """
    best = recs.where(F.col("track_id").isNotNull()).groupBy("user_id", "track_id").agg(F.min("rank").alias("rank"))
    n_rel = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    hits = relevant.join(best, ["user_id", "track_id"], "inner")
    kmax = max(cutoffs)
    idcg = [0.0]
    for i in range(1, kmax + 1):
        idcg.append(idcg[-1] + 1.0 / math.log2(i + 1))
    idcg_arr = F.array(*[F.lit(v) for v in idcg])
    aggs = []
    for k in cutoffs:
        in_k = F.col("rank") <= k
        aggs += [
            F.count(F.when(in_k, 1)).alias(f"h{k}"),
            F.sum(F.when(in_k, 1.0 / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias(f"g{k}"),
        ]
    per_user_hits = hits.groupBy("user_id").agg(*aggs)
    per_user = n_rel.join(per_user_hits, "user_id", "left")
    rows = None
    for k in cutoffs:
        h = F.coalesce(F.col(f"h{k}"), F.lit(0))
        g = F.coalesce(F.col(f"g{k}"), F.lit(0.0))
        ideal = idcg_arr[F.least(F.col("n_rel"), F.lit(k)).cast("int")]
        one = per_user.agg(
            F.count(F.lit(1)).alias("users"),
            F.avg(h / F.lit(float(k))).alias("precision"),
            F.avg(h / F.col("n_rel")).alias("recall"),
            F.avg(g / ideal).alias("ndcg"),
        ).select(F.lit(k).alias("k"), "users", "precision", "recall", "ndcg")
        rows = one if rows is None else rows.unionByName(one)
    return rows
