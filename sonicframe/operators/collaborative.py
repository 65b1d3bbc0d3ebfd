"""Collaborative filtering on implicit play counts with MLlib's alternating least squares.

MLlib computes the factorization. Its own recommendations cannot leave out what a user played, so asking
for enough of them would take lists as long as the longest history; ``top_products`` ranks unplayed tracks only.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.operators.ranking import global_rank
from sonicframe.operators.top_products import top_products
from sonicframe.session import cut_lineage


def observations(interactions: DataFrame) -> DataFrame:
    """Pairs with plays > 0 as ALS input: ``user, item, rating, user_id, track_id``.

    MLlib wants 32-bit ids, so ``user`` and ``item`` number the real ids in their order.
    """
    played = cut_lineage(interactions.where(F.col("plays") > 0).select("user_id", "track_id", F.col("plays").cast("float").alias("rating")))
    users = global_rank(played.select("user_id").distinct(), [F.col("user_id")], "user")
    items = global_rank(played.select("track_id").distinct(), [F.col("track_id")], "item")
    return played.join(users, "user_id").join(items, "track_id").select("user", "item", "rating", "user_id", "track_id")


def fit(obs: DataFrame, factors: int = 10, reg: float = 0.1, alpha: float = 1.0, iterations: int = 10,
        seed: int = 0, blocks: int = 10) -> ALSModel:
    """A factorization of ``obs``. Every step sends an item's factors to each of the ``blocks`` with a user of it,
    and back, so fewer blocks take less work in all, and more of them let more tasks share it."""
    als = ALS(
        numUserBlocks=blocks, numItemBlocks=blocks,
        rank=factors, regParam=reg, alpha=alpha, maxIter=iterations, implicitPrefs=True,
        userCol="user", itemCol="item", ratingCol="rating", seed=seed, coldStartStrategy="drop",
    )
    return als.fit(obs)


def recommend_unplayed(model: ALSModel, obs: DataFrame, k: int = 10) -> DataFrame:
    """Top-k unplayed observed tracks per user by ``x_u . y_i``: ``user_id, rank, track_id, score``."""
    ranked = top_products(model.userFactors, model.itemFactors, obs.select("user", "item"), k)
    named = ranked.join(obs.select("user", "user_id").distinct(), "user").join(obs.select("item", "track_id").distinct(), "item")
    return named.select("user_id", "rank", "track_id", "score")
