"""Connected components of an edge table by alternating large-star and small-star steps.

Each step is one grouped minimum and one join, so a node with any number of neighbours is never
held in one place: the minimum is pre-aggregated and the join may split a crowded key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.session import cut_lineage

#: A task takes so many rows of a stored table on average, or fewer if there are not enough for all cores.
ROWS_PER_TASK = 100_000


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    It does so once the JVM has collected those plans, which may take half an hour by itself. Loops
    of many small shuffles would fill the executors' disks with files until then.
    """
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table and count it; few rows are dealt to few tasks, whatever the number of shuffle partitions."""
    kept = cut_lineage(df)
    rows = kept.count()
    return kept.coalesce(_tasks(kept, rows)), rows


def _tasks(df: DataFrame, rows: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours; edges may repeat."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).coalesce(tasks)
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m")).coalesce(tasks)
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks)
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges (a, b)`` with the smallest node they can reach: (id, component).

    Only nodes with an edge to another node are returned. Loops and repeated edges don't matter.
    Every round is checkpointed to the shared folder, so a lost executor repeats one round at most.
    """
    state, rows = stored(edges.where("a <> b").distinct())
    tasks = _tasks(state, rows)
    before = None
    while True:
        state = cut_lineage(_small_star(_large_star(state, tasks), tasks))
        now = state.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == before:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
