"""Count window over a message stream: the first n valid messages of each topic partition.

The buffer is a table written once per micro-batch (``buffer/batch_id=<b>``: at most n messages
per partition not yet answered). Each batch merges the previous buffer with its own messages,
keeps the n smallest offsets per partition (a window group limit, cut before the shuffle),
answers every partition that reached n, and writes the rest back. Answered partitions are
skipped from then on, so work and state stay bounded by n per partition however long the stream
runs. A replayed batch reads the buffer of the batch before it, so the replay writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.operators import neighbors
from sonicframe.streaming import runtime

ANSWER_SCHEMA = "partition int, query_offset bigint, query_file string, rank int, offset bigint, file string, distance double"
BUFFER_SCHEMA = "partition int, offset bigint, file string, features array<double>"


def answer(buffer: DataFrame, k: int) -> DataFrame:
    """Rank each partition's buffered messages by distance to its smallest-offset message.

    Only messages whose features have the query's length are ranked; ties go to the smaller offset.
    The join is on the partition key with one query row per partition, so it is linear in the buffer.
    """
    first = Window.partitionBy("partition").orderBy("offset")
    queries = buffer.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).select(
        "partition", F.col("offset").alias("query_offset"), F.col("file").alias("query_file"),
        F.col("features").alias("_qf"),
    )
    scored = buffer.join(queries, "partition").where(F.size("features") == F.size("_qf")).withColumn(
        "distance", F.sqrt(F.aggregate(F.zip_with("features", "_qf", lambda a, b: (a - b) * (a - b)),
                                       F.lit(0.0), lambda acc, x: acc + x))
    )
    order = Window.partitionBy("partition").orderBy(F.round("distance", neighbors.ROUND_DECIMALS), "offset")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("partition", "query_offset", "query_file", F.col("rank").cast("int"), "offset", "file", "distance")


def step(spark: SparkSession, location: str, batch: DataFrame, batch_id: int, n: int, k: int) -> None:
    """Advance the buffer by one micro-batch of valid messages (``partition, offset, file, features``)."""
    previous = runtime.latest_batch_before(spark, location, "buffer", batch_id)
    answered = runtime.read_batches(spark, location, "answers", ANSWER_SCHEMA)
    done = answered.where(F.col(runtime.BATCH_COL) < batch_id).select("partition").distinct()
    fresh = batch.select("partition", "offset", "file", "features").join(done, "partition", "left_anti")
    pool = fresh if previous is None else fresh.unionByName(spark.read.schema(BUFFER_SCHEMA).parquet(previous))
    by_offset = Window.partitionBy("partition").orderBy("offset")
    kept = pool.withColumn("_r", F.row_number().over(by_offset)).where(F.col("_r") <= n).drop("_r")
    kept = kept.persist()
    full = kept.groupBy("partition").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n).select("partition")
    runtime.write_batch(answer(kept.join(full, "partition", "left_semi"), k), location, "answers", batch_id)
    runtime.write_batch(kept.join(full, "partition", "left_anti"), location, "buffer", batch_id)
    kept.unpersist()


def partial_answers(spark: SparkSession, location: str, k: int) -> DataFrame:
    """Answers from the partitions still buffering (fewer than n messages), flagged as partial."""
    latest = runtime.latest_batch_before(spark, location, "buffer", None)
    if latest is None:
        return spark.createDataFrame([], ANSWER_SCHEMA + ", partial boolean")
    return answer(spark.read.schema(BUFFER_SCHEMA).parquet(latest), k).withColumn("partial", F.lit(True))
