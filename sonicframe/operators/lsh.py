"""Random-projection LSH: bucket index, candidate counts and candidate-restricted neighbours.

The bucket of a vector in table j is ``floor((v . u_j) / bucket_length)`` for a stored unit vector
``u_j``. Projections are a parameter table (tables x dimension doubles, bounded and checked), so
hashing is a literal expression per row: no join.

Neighbours among candidates (files sharing at least one bucket) never enumerate bucket pairs:
the top-k within each bucket is an exact band join restricted to the bucket (``exact_knn`` with the
bucket as a group column), and the union over tables of those per-bucket top-k lists contains the
top-k among all candidates. Candidate counts use inclusion–exclusion over sets of tables, which is
linear in the number of files.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.operators import neighbors

MAX_PROJECTION_VALUES = 1 << 20


def draw_projections(spark: SparkSession, dim: int, num_tables: int, seed: int) -> DataFrame:
    """``num_tables`` random unit vectors of length ``dim``: ``hash_table, u`` (in 1-D, [1] or [-1])."""
    if dim * num_tables > MAX_PROJECTION_VALUES:
        raise ValueError("projection table too large")
    rng = np.random.default_rng(seed)
    rows = []
    for j in range(num_tables):
        u = rng.standard_normal(dim)
        while not np.any(u):
            u = rng.standard_normal(dim)
        u = u / np.linalg.norm(u)
        rows.append((j, [float(x) for x in u]))
    return spark.createDataFrame(rows, "hash_table int, u array<double>")


def collect_projections(projections: DataFrame) -> list[tuple[int, list[float]]]:
    rows = projections.select("hash_table", "u").orderBy("hash_table").collect()
    if sum(len(r["u"]) for r in rows) > MAX_PROJECTION_VALUES:
        raise ValueError("projection table too large")
    return [(int(r["hash_table"]), list(r["u"])) for r in rows]


def _dot(vec, u: list[float]):
    lit = F.array(*[F.lit(float(x)) for x in u])
    return F.aggregate(F.zip_with(F.col(vec), lit, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)


def bucket_columns(vec: str, projections: list[tuple[int, list[float]]], bucket_length: float):
    """One bucket expression per table, in table order."""
    return [
        (j, F.floor(_dot(vec, u) / F.lit(float(bucket_length))).cast("bigint"))
        for j, u in projections
    ]


def hash_vectors(index: DataFrame, projections: list[tuple[int, list[float]]], bucket_length: float,
                 key: str = "file", vec: str = "scaled") -> DataFrame:
    """``key, hash_table, bucket`` for every vector and table."""
    cols = bucket_columns(vec, projections, bucket_length)
    packed = F.array(*[F.struct(F.lit(j).alias("hash_table"), b.alias("bucket")) for j, b in cols])
    return index.select(key, F.explode(packed).alias("h")).select(key, "h.hash_table", "h.bucket")


def candidate_counts(index: DataFrame, projections: list[tuple[int, list[float]]], bucket_length: float,
                     key: str = "file", vec: str = "scaled") -> DataFrame:
    """For every vector, the number of vectors (itself included) sharing a bucket in at least one table.

    |union of buckets| = sum over non-empty table sets S of (-1)^(|S|+1) * #vectors matching on all of S.
    Tables with identical projections hash identically and are merged first, so one-dimensional
    indexes (projections +1 or -1) need at most three table sets.
    """
    distinct_u: list[list[float]] = []
    for _, u in projections:
        if u not in distinct_u:
            distinct_u.append(u)
    cols = [b for _, b in bucket_columns(vec, [(i, u) for i, u in enumerate(distinct_u)], bucket_length)]
    hashed = index.select(key, *[c.alias(f"_h{i}") for i, c in enumerate(cols)])
    subsets = [s for r in range(1, len(cols) + 1) for s in itertools.combinations(range(len(cols)), r)]
    if len(subsets) > 4096:
        raise ValueError("too many distinct hash tables for exact candidate counting")
    signs = F.array(*[
        F.struct(
            F.lit(si).alias("s"),
            F.lit(1 if len(s) % 2 else -1).alias("sign"),
            F.array(*[F.col(f"_h{i}") for i in s]).alias("sig"),
        )
        for si, s in enumerate(subsets)
    ])
    exploded = hashed.select(key, F.explode(signs).alias("x")).select(key, "x.s", "x.sign", "x.sig")
    sizes = exploded.groupBy("s", "sig").agg(F.count(F.lit(1)).alias("n"))
    joined = exploded.join(sizes, ["s", "sig"], "inner")
    return joined.groupBy(key).agg(F.sum(F.col("sign") * F.col("n")).cast("bigint").alias("candidates"))


def candidate_knn(index: DataFrame, buckets: DataFrame, k: int, key: str = "file", vec: str = "scaled",
                  extra_groups=(), queries: DataFrame | None = None) -> DataFrame:
    """Top-k among files sharing a bucket in any table: ``*extra_groups, file, rank, neighbor, distance``.

    ``buckets`` holds ``key, *extra_groups, hash_table, bucket``; ``extra_groups`` lets several
    settings (for example bucket lengths) be answered in one job. ``queries`` (``key, vec`` plus
    their own ``hash_table, bucket`` rows) defaults to every indexed vector.
    """
    groups = list(extra_groups)
    with_vec = buckets.join(index.select(key, vec), key, "inner")
    asking = with_vec if queries is None else queries
    per_bucket = neighbors.exact_knn(
        asking, with_vec, k, query_key=key, corpus_key=key, query_vec=vec, corpus_vec=vec,
        group_cols=groups + ["hash_table", "bucket"], out_query="file", out_neighbor="neighbor",
    )
    merged = per_bucket.groupBy(*groups, "file", "neighbor").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy(*groups, "file").orderBy(F.round("distance", neighbors.ROUND_DECIMALS), "neighbor")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(*groups, "file", F.col("rank").cast("int"), "neighbor", "distance")
