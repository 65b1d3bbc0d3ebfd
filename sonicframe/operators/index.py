"""The recommendation index: one scaled track vector per file, and the scaler bounds fitted on it.

Building it is one pass over the feature store (mean per document, smallest-``_id`` document per
file), one aggregation for the bounds, and a narrow projection to scale. Storing it lets every
request reuse the fit instead of refitting on each request.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe import schemas
from sonicframe.operators import features, scaling
from sonicframe.session import path_exists
from sonicframe.sources import tables

INDEX_SCHEMA = "file string, _id string, vector array<double>, scaled array<double>"
BOUNDS_SCHEMA = "dim int, min double, max double, n bigint"


@dataclass
class TrackIndex:
    vectors: DataFrame  # file, _id, vector, scaled
    bounds: DataFrame  # dim, min, max, n


def build(docs: DataFrame) -> TrackIndex:
    corpus = features.corpus_vectors(docs)
    bounds = scaling.fit_minmax(corpus, "vector")
    lo, hi = scaling.minmax_bounds(bounds)
    vectors = corpus.select("file", "_id", "vector", scaling.minmax_scale("vector", lo, hi).alias("scaled"))
    return TrackIndex(vectors, bounds)


def store(index: TrackIndex, location: str) -> TrackIndex:
    """Write the index and bounds under ``location`` (overwriting) and return the reloaded tables."""
    tables.write_table(index.vectors, os.path.join(location, "index"))
    tables.write_table(index.bounds, os.path.join(location, "bounds"))
    return load(index.vectors.sparkSession, location)


def load(spark: SparkSession, location: str) -> TrackIndex:
    return TrackIndex(
        spark.read.schema(INDEX_SCHEMA).parquet(os.path.join(location, "index")),
        spark.read.schema(BOUNDS_SCHEMA).parquet(os.path.join(location, "bounds")),
    )


def exists(spark: SparkSession, location: str | None) -> bool:
    """Whether a stored index (its bounds table) is present at ``location``."""
    return bool(location) and path_exists(spark, os.path.join(location, "bounds"))


def read_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature store read with its declared schema."""
    return spark.read.schema(schemas.FEATURE_DOCS).parquet(tables.table_path(tables_dir, "feature_docs"))


def sample_queries(vectors: DataFrame, seed: int, n: int = 1) -> DataFrame:
    """``n`` files chosen uniformly and reproducibly: smallest MD5 of seed followed by file.

    The order depends only on the data, never on partitioning; ``limit`` keeps n rows per task
    before one final merge. Returns ``file, rank``.
    """
    digest = F.md5(F.concat(F.lit(str(int(seed))), F.col("file")))
    top = vectors.select("file", digest.alias("_h")).orderBy("_h", "file").limit(n)
    return top.select("file", F.row_number().over(Window.orderBy("_h", "file")).cast("int").alias("rank"))


def lookup(vectors: DataFrame, names: DataFrame, on_missing: str = "first") -> DataFrame:
    """Resolve requested names to index rows.

    ``on_missing='first'`` answers an unknown name with the index file with the smallest name
    (``is_fallback`` true); ``'drop'`` leaves it out. Returns ``name, file, is_fallback, scaled``
    with one row per distinct non-null name. The fallback row is one row by construction and is
    inlined into the plan as a literal.
    """
    asked = names.select("name").where(F.col("name").isNotNull()).distinct()
    if on_missing == "drop":
        hits = asked.join(vectors.select(F.col("file").alias("name"), "scaled"), "name", "inner")
        return hits.select("name", F.col("name").alias("file"), F.lit(False).alias("is_fallback"), "scaled")
    if on_missing != "first":
        raise ValueError("on_missing must be 'first' or 'drop'")
    fallback = vectors.agg(F.min(F.struct("file", "scaled")).alias("f")).first()["f"]
    found = asked.join(vectors.select(F.col("file").alias("name"), "scaled"), "name", "left")
    if fallback is None:
        return found.where(F.lit(False)).select(
            "name", F.col("name").alias("file"), F.lit(False).alias("is_fallback"), "scaled"
        )
    fb_scaled = F.array(*[F.lit(float(v)) for v in fallback["scaled"]])
    hit = F.col("scaled").isNotNull()
    return found.select(
        "name",
        F.when(hit, F.col("name")).otherwise(F.lit(fallback["file"])).alias("file"),
        (~hit).alias("is_fallback"),
        F.when(hit, F.col("scaled")).otherwise(fb_scaled).alias("scaled"),
    )
