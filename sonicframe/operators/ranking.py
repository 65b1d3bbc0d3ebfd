"""Distributed global ranking without a single-task window.

``global_rank`` range-partitions rows by the order, numbers rows inside each partition, and adds
the number of rows in all earlier partitions. Only one count per partition reaches the driver, so
the rank of millions of rows never runs in one task.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonicframe.session import cut_lineage


def global_rank(df: DataFrame, order_cols, name: str = "rank", counted: Column | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order_cols`` (must be unique).

    With ``counted``, only rows where it is true count; others get the number of such rows before them.
    """
    order = list(order_cols)
    one = F.lit(1) if counted is None else counted.cast("int")
    placed = cut_lineage(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    counts = sorted((r["_pid"], r["n"]) for r in placed.groupBy("_pid").agg(F.sum(one).alias("n")).collect())
    starts = dict(zip((p for p, _ in counts), itertools.accumulate((n for _, n in counts), initial=0)))
    offset = F.create_map(*itertools.chain.from_iterable((F.lit(p), F.lit(s)) for p, s in starts.items()))
    local = F.sum(one).over(Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    if not starts:
        return placed.withColumn(name, F.lit(0).cast("int")).drop("_pid")
    return placed.withColumn(name, (local + offset[F.col("_pid")]).cast("int")).drop("_pid")
