"""Centroid clustering (Lloyd's rounds) with bounds from fixed pivots, in whole numbers throughout.

The starting centroids serve as pivots for good. Every vector keeps its distances to them, worked out
once. For a vector x, a centroid c and two pivots p and s, Ptolemy's inequality says

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s)

so a round needs only the centroids' distances to the pivots to rule out most centroids of a vector.
The bounds are rounded down by more than their floating-point error. Whatever they leave is compared
exactly, so the result is the same as without them.

A round is one pass over the stored vectors: each batch sends one count and one sum per centroid and
component. Only those centroids, a number fixed by the caller, ever reach the driver.

Defined cases: only vectors with exactly the wanted number of components, none of them null, NaN or
infinite, take part; all others get no row. Fewer vectors than clusters make as many clusters as there
are vectors. Equal centroids leave all but the smallest numbered empty, and empty ones stay where they
are. Repeated rows count each time. A row without an id starts no cluster while others can. An empty
table gives an empty result. Other columns don't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.llm.vectors import matrix, usable, whole_numbers
from sonicframe.session import scratch_location
from sonicframe.sources.tables import persist_and_reload

#: Components have to stay below this, so that squared distances fit a long.
LARGEST = 1 << 27
#: More than the relative error of a bound's few floating-point steps.
SLACK = 1e-12
RESULT = "id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>, centroid_sha256 string"


def squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of every vector to every point, exactly."""
    out = np.empty((len(vectors), len(points)), dtype=np.int64)
    for j, point in enumerate(points):
        gap = vectors - point
        out[:, j] = np.einsum("ij,ij->i", gap, gap)
    return out


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of the distances of vectors to centroids, from both sides' distances to the pivots."""
    x = np.sqrt(to_pivots.astype(np.float64))
    c = np.sqrt(squared(centroids, pivots).astype(np.float64))
    between = np.sqrt(squared(pivots, pivots).astype(np.float64))
    best = np.zeros((len(x), len(centroids)))
    for p, s in combinations(range(len(pivots)), 2):
        if between[p, s]:
            one, other = x[:, p, None] * c[None, :, s], x[:, s, None] * c[None, :, p]
            np.maximum(best, (np.abs(one - other) - SLACK * (one + other)) / between[p, s], out=best)
    return best * (1 - SLACK)


def assign(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of every vector (ties: the smaller number), its squared distance, and how many were worked out."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    rows = np.arange(len(vectors))
    nearest = bounds.argmin(axis=1)
    gap = vectors - centroids[nearest]
    distance = np.einsum("ij,ij->i", gap, gap)
    first, compared = nearest.copy(), len(vectors)
    for j, centroid in enumerate(centroids):
        left = rows[(first != j) & (bounds[:, j] <= np.sqrt(distance.astype(np.float64)) * (1 + SLACK))]
        gap = vectors[left] - centroid
        exact = np.einsum("ij,ij->i", gap, gap)
        closer = (exact < distance[left]) | ((exact == distance[left]) & (j < nearest[left]))
        nearest[left[closer]], distance[left[closer]] = j, exact[closer]
        compared += len(left)
    return nearest, distance, compared


def starting_points(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest sha256 of ``seed:id``: as good as drawn at random, and always the same."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    found = rows.orderBy(drawn.asc_nulls_last(), "v").limit(clusters).collect()
    return np.array([r["v"] for r in found], dtype=np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Assign every usable vector, as floor(scale * x), to one of ``clusters`` centroids after ``rounds`` rounds.

    Returns (id, cluster, distance, cluster_inertia, inertia, centroid, centroid_sha256); distances are squared.
    """
    spark = vectors.sparkSession
    kept = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == width))
    whole = whole_numbers(F.col(vector_col), scale)
    fits = F.forall(whole, lambda x: (x < LARGEST) & (x > -LARGEST))
    kept = kept.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.when(fits, whole).otherwise(F.raise_error(F.lit("a vector's components are too large for squared distances in a long"))).alias("v"),
    )
    kept = persist_and_reload(kept, scratch_location(spark, "whole-vectors"))
    pivots = starting_points(kept, clusters, seed)
    if not len(pivots):
        return spark.createDataFrame([], RESULT)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = squared(matrix(batch["v"], width), pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(pivots)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], lists], ["id", "v", "to_pivots"])

    table = persist_and_reload(kept.mapInArrow(measure, "id bigint, v array<bigint>, to_pivots array<bigint>"), scratch_location(spark, "pivot-distances"))
    centroids = pivots
    for _ in range(rounds):
        moved = next_centroids(table, centroids, pivots)
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, distance, _ = assign(matrix(batch["v"], width), matrix(batch["to_pivots"], len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    found = persist_and_reload(table.mapInArrow(label, "id bigint, cluster int, distance bigint"), scratch_location(spark, "clusters"))
    spread = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    total = sum(spread.values())
    facts = [
        (j, spread[j], total, c.tolist(), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
        for j, c in enumerate(centroids) if j in spread
    ]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(*(field.split()[0] for field in RESULT.split(", ")))


def next_centroids(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Move every centroid to the mean of its vectors, rounded down; those without vectors stay."""
    width = centroids.shape[1]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["v"], width)
            nearest, _, _ = assign(vectors, matrix(batch["to_pivots"], len(pivots)), centroids, pivots)
            for j in np.unique(nearest):
                mine = vectors[nearest == j]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([j], pa.int32()), pa.array([len(mine)]), pa.array([mine.sum(axis=0).tolist()])], ["cluster", "n", "sums"]
                )

    parts = table.mapInArrow(gather, "cluster int, n bigint, sums array<bigint>")
    moved = centroids.copy()
    # exact decimals: a sum over the whole table may exceed a long
    sums = parts.select("cluster", "n", F.posexplode("sums").alias("i", "part")).groupBy("cluster", "i")
    for row in sums.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(28,0)")).alias("total")).collect():
        moved[row["cluster"], row["i"]] = int(row["total"]) // row["n"]
    return moved
