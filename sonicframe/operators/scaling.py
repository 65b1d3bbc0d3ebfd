"""Corpus-wide scalers and projections of vector columns (arrays of doubles of any length).

Fitting is a distributed aggregation per dimension (partial then final, no per-row Python). The
fitted state is small by construction — one row per dimension, checked against ``MAX_DIM`` — so it
is inlined into the transform as literal arrays, as MLlib's scaler models do, and the transform
stays a narrow, code-generated projection.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DIM = 65536


def _dims(rows, what: str) -> int:
    d = len(rows)
    if d > MAX_DIM:
        raise ValueError(f"{what}: {d} dimensions exceed the supported {MAX_DIM}")
    return d


def fit_minmax(vectors: DataFrame, col: str = "vector") -> DataFrame:
    """Global minimum and maximum of each dimension: ``dim, min, max, n`` (n = vectors fitted)."""
    exploded = vectors.select(F.posexplode(col).alias("dim", "x"))
    per_dim = exploded.groupBy("dim").agg(
        F.min("x").alias("min"), F.max("x").alias("max"), F.count(F.lit(1)).alias("n")
    )
    return per_dim.select(F.col("dim").cast("int"), "min", "max", "n")


def minmax_bounds(bounds: DataFrame) -> tuple[list[float], list[float]]:
    """Collect fitted bounds (one row per dimension, size-checked) as two lists ordered by dim."""
    rows = bounds.select("dim", "min", "max").orderBy("dim").collect()
    _dims(rows, "min-max bounds")
    return [r["min"] for r in rows], [r["max"] for r in rows]


def minmax_scale(col, lo: list[float], hi: list[float]) -> Column:
    """``(x - min) / (max - min)`` per dimension; 0.5 where max = min; nothing clipped, NaN stays NaN."""
    c = F.col(col) if isinstance(col, str) else col
    los = F.array(*[F.lit(float(v)) for v in lo])
    his = F.array(*[F.lit(float(v)) for v in hi])
    return F.transform(
        c,
        lambda x, i: F.when(his[i] == los[i], F.lit(0.5)).otherwise((x - los[i]) / (his[i] - los[i])),
    )


def apply_minmax(vectors: DataFrame, bounds: DataFrame, col: str = "vector", out: str = "scaled") -> DataFrame:
    lo, hi = minmax_bounds(bounds)
    return vectors.withColumn(out, minmax_scale(col, lo, hi))


def fit_standard(vectors: DataFrame, col: str = "profile") -> DataFrame:
    """Per-dimension mean and sample standard deviation: ``dim, mean, std, n``."""
    exploded = vectors.select(F.posexplode(col).alias("dim", "x"))
    return exploded.groupBy("dim").agg(
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"), F.count("x").alias("n")
    ).select(F.col("dim").cast("int"), "mean", "std", "n")


def standard_scale(col, means: list[float], stds: list[float | None]) -> Column:
    """``(x - mean) / std`` per dimension; 0 where the deviation is 0 or undefined (one row)."""
    c = F.col(col) if isinstance(col, str) else col
    ms = F.array(*[F.lit(float(v)) for v in means])
    ss = F.array(*[F.lit(float(v) if v is not None and v == v else 0.0) for v in stds])
    return F.transform(c, lambda x, i: F.when(ss[i] > 0, (x - ms[i]) / ss[i]).otherwise(F.lit(0.0)))


def standardize(vectors: DataFrame, stats: DataFrame, col: str = "profile", out: str = "z") -> DataFrame:
    rows = stats.select("dim", "mean", "std").orderBy("dim").collect()
    _dims(rows, "standardization")
    return vectors.withColumn(out, standard_scale(col, [r["mean"] for r in rows], [r["std"] for r in rows]))


def covariance(vectors: DataFrame, col: str = "z") -> DataFrame:
    """Sample covariance of a vector column as ``i, j, cov`` (d x d rows), from partial sums."""
    n_and_means = vectors.select(F.posexplode(col).alias("i", "x")).groupBy("i").agg(
        F.sum("x").alias("s"), F.count("x").alias("n")
    )
    products = vectors.select(F.posexplode(col).alias("i", "xi"), F.col(col).alias("v")).select(
        "i", F.posexplode("v").alias("j", "xj"), "xi"
    )
    sums = products.groupBy("i", "j").agg(F.sum(F.col("xi") * F.col("xj")).alias("sxy"))
    mi = n_and_means.select(F.col("i"), F.col("s").alias("si"), "n")
    mj = n_and_means.select(F.col("i").alias("j"), F.col("s").alias("sj"))
    joined = sums.join(mi, "i").join(mj, "j")
    cov = (F.col("sxy") - F.col("si") * F.col("sj") / F.col("n")) / (F.col("n") - 1)
    return joined.select("i", "j", F.when(F.col("n") > 1, cov).otherwise(F.lit(0.0)).alias("cov"))


def principal_components(cov: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k unit eigenvectors (rows) and eigenvalues of a d x d covariance given as ``i, j, cov``.

    Each component is signed so its entry of largest absolute value is positive (lower index on
    ties). The d x d matrix is small and bounded by the vector dimension, so the eigen-decomposition
    runs on the driver, as MLlib's PCA does.
    """
    rows = cov.collect()
    d = int(max((max(r["i"], r["j"]) for r in rows), default=-1)) + 1
    _dims(range(d), "covariance")
    m = np.zeros((d, d))
    for r in rows:
        m[r["i"], r["j"]] = r["cov"]
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(-vals, kind="stable")[:k]
    comps = vecs[:, order].T.copy()
    for row in comps:
        top = int(np.argmax(np.abs(row)))
        if row[top] < 0:
            row *= -1
    return comps, vals[order]


def project(col, components: np.ndarray) -> Column:
    """Dot products of a vector column with each component (rows of ``components``)."""
    c = F.col(col) if isinstance(col, str) else col
    outs = []
    for comp in components:
        u = F.array(*[F.lit(float(v)) for v in comp])
        outs.append(F.aggregate(F.zip_with(c, u, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))
    return F.array(*outs)
