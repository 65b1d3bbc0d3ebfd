"""Similarity of things by the groups they share: tracks by listening sessions, artists by listeners.

``memberships`` has one row per group and item, each pair once. Two items are as similar as the cosine
of their groups: shared / sqrt(groups of one * groups of the other). Shared groups are counted by an
equi-join within the groups and a partial aggregate, so the pairs of an item found in most groups are
spread over all tasks. Every unordered pair is counted once. A task holds its different pairs in memory while
it counts, and pairs grow much faster than the bytes of ``memberships``, so tasks are dealt by pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Similarities that agree in so many decimals are ties.
DECIMALS = 9
#: About so many pairs are counted by one task.
PAIRS_PER_TASK = 8_000_000


def similar_items(memberships: DataFrame, groups: list[str], item: str) -> DataFrame:
    """``item, other, shared, similarity`` for all ordered pairs of different items with a shared group.

    ``memberships`` is read several times, so it should be a stored table.
    """
    n = F.col("n").cast("double")
    counted = memberships.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")).agg(F.sum(n * (n - 1) / 2)).first()[0]
    tasks = max(memberships.sparkSession.sparkContext.defaultParallelism, math.ceil((counted or 0) / PAIRS_PER_TASK))
    dealt = memberships.repartition(tasks, *groups)
    one = dealt.select(*groups, F.col(item).alias("one"))
    two = dealt.select(*groups, F.col(item).alias("two"))
    pairs = one.join(two, groups).where("one < two").groupBy("one", "two").agg(F.count(F.lit(1)).alias("shared"))
    sizes = memberships.groupBy(F.col(item).alias("one")).agg(F.count(F.lit(1)).cast("double").alias("n_one"))
    sized = pairs.join(sizes, "one").join(sizes.select(F.col("one").alias("two"), F.col("n_one").alias("n_two")), "two")
    either = F.array(F.struct(F.col("one").alias("a"), F.col("two").alias("b")), F.struct(F.col("two").alias("a"), F.col("one").alias("b")))
    return sized.select(
        F.explode(either).alias("p"), "shared", (F.col("shared") / F.sqrt(F.col("n_one") * F.col("n_two"))).alias("similarity")
    ).select(F.col("p.a").alias(item), F.col("p.b").alias("other"), "shared", "similarity")


def best(rows: DataFrame, per: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The k rows of each group with the highest rounded score, ties by ``tie``, with their ``rank``."""
    order = Window.partitionBy(*per).orderBy(F.round(score, DECIMALS).desc(), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
