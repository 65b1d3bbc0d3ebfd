"""Distributed global rank equals a driver-side sort, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from sonicframe.operators.ranking import global_rank


def test_global_rank_matches_sorted_order(spark):
    rows = [(i, (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, plays bigint").repartition(9)
    ranked = {r["id"]: r["rank"] for r in global_rank(df, [F.col("plays").desc(), F.col("id")]).collect()}
    want = {i: n for n, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), start=1)}
    assert ranked == want


def test_global_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "id bigint, plays bigint")
    assert global_rank(df, [F.col("plays").desc(), F.col("id")]).count() == 0
