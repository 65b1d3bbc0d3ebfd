"""Approximate-search jobs over a stored random-projection hash index.

The stored hash index lives in one folder: ``projections`` (hash_table, u), ``params``
(bucket_length, parts), ``bounds`` (scaler) and ``files``, a merged table with each file's scaled vector
and buckets. Fitting replaces an earlier index in the same folder, and adding documents changes only
the parts of ``files`` they fall in. Queries reload it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.functions import paths
from sonicframe.operators import index as index_ops
from sonicframe.operators import catalog, features, lsh, neighbors, scaling
from sonicframe.plans import recommend
from sonicframe.session import path_exists, scratch_location
from sonicframe.sources import merged_table, tables

BUCKET_LENGTH = 0.1
NUM_TABLES = 5
PROJECTION_SEED = 7


def fit_hash_index(
    spark: SparkSession,
    tables_dir: str,
    location: str,
    bucket_length: float = BUCKET_LENGTH,
    num_tables: int = NUM_TABLES,
    seed: int = PROJECTION_SEED,
    parts: int | None = None,
) -> None:
    """Build the scaled index, draw projections once, hash every vector and store it all (overwrite)."""
    parts = parts or PARTS
    built = index_ops.build(index_ops.read_docs(spark, tables_dir))
    tables.write_table(built.bounds, os.path.join(location, "bounds"))
    dim = spark.read.parquet(os.path.join(location, "bounds")).count()
    projections = lsh.draw_projections(spark, max(dim, 1), num_tables, seed)
    merged_table.merge(
        _hashed(built.vectors, lsh.collect_projections(projections), bucket_length), os.path.join(location, "files"), _part(parts), HASHED
    )
    params = spark.createDataFrame([(float(bucket_length), parts)], "bucket_length double, parts int")
    tables.write_table(params, os.path.join(location, "params"))
    tables.write_table(projections, os.path.join(location, "projections"))


HASHED = "file string, _id string, vector array<double>, scaled array<double>, buckets array<struct<hash_table: int, bucket: bigint>>"
#: Parts of the table of files; more for an index of billions.
PARTS = 16


def _part(parts: int):
    return F.pmod(F.xxhash64("file"), F.lit(parts))


def _hashed(vectors: DataFrame, projections: list, bucket_length: float) -> DataFrame:
    """Index rows with their bucket in every hash table."""
    buckets = [F.struct(F.lit(j).alias("hash_table"), b.alias("bucket")) for j, b in lsh.bucket_columns("scaled", projections, bucket_length)]
    return vectors.select("file", "_id", "vector", "scaled", F.array(*buckets).alias("buckets"))


def load_hash_index(spark: SparkSession, location: str):
    """The stored index, its projections and bucket length, and ``file, hash_table, bucket``."""
    files = merged_table.read(spark, os.path.join(location, "files"), HASHED)
    bounds = spark.read.schema(index_ops.BOUNDS_SCHEMA).parquet(os.path.join(location, "bounds"))
    proj = lsh.collect_projections(spark.read.parquet(os.path.join(location, "projections")))
    bucket_length = spark.read.parquet(os.path.join(location, "params")).first()["bucket_length"]
    buckets = files.select("file", F.explode("buckets").alias("b")).select("file", "b.hash_table", "b.bucket")
    return index_ops.TrackIndex(files.drop("buckets"), bounds), proj, float(bucket_length), buckets


def add_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Hash feature documents into the stored index with its own bounds and projections, without refitting.

    The newest usable document of each file replaces what the index has of that file. Returns the updated
    index beside the earlier one: ``file, hash_table, _id, status, bucket, previous_bucket, changed``. The
    files that changed bucket are also written to a new folder of ``changes``.
    """
    where = os.path.join(location, "files")
    stored, projections, bucket_length, _ = load_hash_index(spark, location)
    lo, hi = scaling.minmax_bounds(stored.bounds)
    newest = features.newest_vectors(docs).withColumn("scaled", scaling.minmax_scale("vector", lo, hi))
    added = tables.persist_and_reload(_hashed(newest, projections, bucket_length), scratch_location(spark, "added_hashes"))

    before = merged_table.read(spark, where, HASHED)
    old, new = before.select("file", F.struct("_id", "buckets").alias("old")), added.select("file", F.struct("_id", "buckets").alias("new"))
    both = old.join(new, "file", "full").withColumn("now", F.coalesce("new", "old"))
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "kept").otherwise("rehashed")
    # both lists hold the same tables in the same order
    pairs = F.when(F.col("old").isNull(), F.transform("now.buckets", lambda b: F.struct(b.alias("b"), F.lit(None).cast("bigint").alias("previous")))).otherwise(
        F.zip_with("now.buckets", "old.buckets", lambda b, o: F.struct(b.alias("b"), o["bucket"].alias("previous")))
    )
    report = both.select("file", F.col("now._id").alias("_id"), status.alias("status"), F.explode(pairs).alias("p")).select(
        "file", "p.b.hash_table", "_id", "status", "p.b.bucket", F.col("p.previous").alias("previous_bucket"),
        F.coalesce(F.col("p.b.bucket") != F.col("p.previous"), F.lit(False)).alias("changed"),
    )
    report = tables.persist_and_reload(report, scratch_location(spark, "hash_report"))
    parts = spark.read.parquet(os.path.join(location, "params")).first()["parts"]
    merged_table.merge(
        added, where, _part(parts), HASHED, lambda kept, rows: kept.join(rows.select("file"), "file", "left_anti").unionByName(rows)
    )
    number = merged_table.snapshot(spark, where)[0]
    tables.write_table(report.where("changed"), os.path.join(location, "changes", str(number)))
    return report


def lsh_index_incremental(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Add the documents that arrived after the feature store was hashed, and tell which files moved.

    ``location`` names a stored index; without it, one is built over the stored documents first.
    """
    if location is None or not path_exists(spark, os.path.join(location, "projections")):
        location = location or scratch_location(spark, "lsh_index")
        fit_hash_index(spark, tables_dir, location)
    return add_documents(spark, tables.read_table(spark, tables_dir, "feature_docs_added"), location)


_STORED_HASH_INDEXES: dict[tuple, str] = {}


def _hash_key(spark: SparkSession, tables_dir: str, bucket_length: float, num_tables: int, seed: int) -> tuple:
    return (recommend.store_signature(spark, tables_dir), float(bucket_length), int(num_tables), int(seed))


def lsh_bucket_hashes(spark: SparkSession, tables_dir: str, location: str | None = None,
                      bucket_length: float = BUCKET_LENGTH, num_tables: int = NUM_TABLES,
                      seed: int = PROJECTION_SEED) -> DataFrame:
    """Hash every scaled track vector into buckets and store the index; returns the reloaded buckets.

    The stored index is remembered for this session and feature store, so later approximate
    queries with the same settings serve from it.
    """
    location = location or scratch_location(spark, "lsh_index")
    fit_hash_index(spark, tables_dir, location, bucket_length, num_tables, seed)
    _STORED_HASH_INDEXES[_hash_key(spark, tables_dir, bucket_length, num_tables, seed)] = location
    return load_hash_index(spark, location)[3]


def stored_hash_index(spark: SparkSession, tables_dir: str, location: str | None = None,
                      bucket_length: float = BUCKET_LENGTH, num_tables: int = NUM_TABLES,
                      seed: int = PROJECTION_SEED) -> str:
    """Folder of a stored hash index: ``location`` (fitted there when absent), this session's index
    for the same feature store and settings, or a newly fitted one."""
    if location:
        if not path_exists(spark, os.path.join(location, "projections")):
            fit_hash_index(spark, tables_dir, location, bucket_length, num_tables, seed)
        return location
    key = _hash_key(spark, tables_dir, bucket_length, num_tables, seed)
    known = _STORED_HASH_INDEXES.get(key)
    if known and path_exists(spark, os.path.join(known, "projections")):
        return known
    target = scratch_location(spark, "lsh_index")
    fit_hash_index(spark, tables_dir, target, bucket_length, num_tables, seed)
    _STORED_HASH_INDEXES[key] = target
    return target


def song_recommendation_lsh(spark: SparkSession, tables_dir: str, seed: int = 42, k: int = 5,
                            location: str | None = None, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Approximate answer for a reproducibly random query track: nearest files sharing a bucket.

    Refits and stores the hash index (overwriting), samples the query with ``seed``, keeps the
    candidates sharing any of the query's buckets and ranks them by exact distance.
    """
    location = location or scratch_location(spark, "lsh_index")
    fit_hash_index(spark, tables_dir, location)
    idx, _, _, buckets = load_hash_index(spark, location)
    chosen = index_ops.sample_queries(idx.vectors, seed, 1).first()
    empty = "query_file string, rank int, file string, relative_path string, distance double"
    if chosen is None:
        return spark.createDataFrame([], empty)
    qfile = chosen["file"]
    qvec = idx.vectors.where(F.col("file") == qfile).first()["scaled"]
    qb = buckets.where(F.col("file") == qfile).select("hash_table", "bucket")
    cand = buckets.join(qb, ["hash_table", "bucket"], "left_semi").select("file").distinct()
    pool = idx.vectors.join(cand, "file", "left_semi")
    top = neighbors.nearest_to_vector(pool, list(qvec), k, key="file", vec="scaled")
    files = tables.read_table(spark, tables_dir, "audio_files").select("path")
    located = catalog.resolve_paths(top, files, "file", root)
    return located.select(F.lit(qfile).alias("query_file"), "rank", "file", "relative_path", "distance")


def lsh_candidate_knn(spark: SparkSession, tables_dir: str, k: int = 5, location: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Approximate k nearest files of every file among files sharing a bucket; written as a table."""
    location = stored_hash_index(spark, tables_dir, location)
    idx, proj, bucket_length, buckets = load_hash_index(spark, location)
    nbrs = lsh.candidate_knn(idx.vectors, buckets, k)
    counts = lsh.candidate_counts(idx.vectors, proj, bucket_length)
    result = nbrs.join(counts, "file", "inner").select("file", "rank", "neighbor", "distance", "candidates")
    return tables.persist_and_reload(result, out or scratch_location(spark, "lsh_candidate_knn"))


TUNING_BUCKET_LENGTHS = (0.01, 0.02, 0.05, 0.1, 0.2)
TUNING_TABLES = (1, 2, 5, 10)
TUNING_RECALL = 0.95


def lsh_tuning(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = PROJECTION_SEED,
               location: str | None = None) -> DataFrame:
    """Score bucket lengths and table counts by recall against exact neighbours and by candidate cost.

    All settings are answered by one plan: buckets for every bucket length and all ten stored
    projections, per-bucket exact top-k, then a union over the first T tables for each T. Recall is
    total hits over (files x k) as one integer ratio, so equal settings tie exactly.
    """
    location = location or scratch_location(spark, "lsh_tuning_index")
    fit_hash_index(spark, tables_dir, location, TUNING_BUCKET_LENGTHS[0], max(TUNING_TABLES), seed)
    idx, proj, _, _ = load_hash_index(spark, location)
    vectors = idx.vectors
    n_files = vectors.count()

    per_length = [
        lsh.hash_vectors(vectors, proj, bl).withColumn("bucket_length", F.lit(float(bl)))
        for bl in TUNING_BUCKET_LENGTHS
    ]
    buckets = per_length[0]
    for extra in per_length[1:]:
        buckets = buckets.unionByName(extra)
    with_vec = buckets.join(vectors.select("file", "scaled"), "file", "inner")
    per_bucket = neighbors.exact_knn(
        with_vec, with_vec, k, query_vec="scaled", corpus_vec="scaled",
        group_cols=["bucket_length", "hash_table", "bucket"],
    )
    tables_arr = F.array(*[F.lit(t) for t in TUNING_TABLES])
    spread = per_bucket.withColumn("num_tables", F.explode(F.filter(tables_arr, lambda t: t > F.col("hash_table"))))
    merged = spread.groupBy("bucket_length", "num_tables", "file", "neighbor").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("bucket_length", "num_tables", "file").orderBy(
        F.round("distance", neighbors.ROUND_DECIMALS), "neighbor"
    )
    approx = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    exact = neighbors.exact_knn(vectors, vectors, k, query_vec="scaled", corpus_vec="scaled").select(
        "file", "neighbor", F.lit(1).alias("hit")
    )
    n_exact = min(k, n_files)
    scored = approx.join(exact, ["file", "neighbor"], "left").groupBy("bucket_length", "num_tables", "file").agg(
        F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits")
    )
    per_setting = scored.groupBy("bucket_length", "num_tables").agg(
        F.sum("hits").alias("hit_total"),
        F.sum(F.when(F.col("n") < k, 1).otherwise(0)).alias("short_results"),
    )

    counts = None
    for bl in TUNING_BUCKET_LENGTHS:
        for t in TUNING_TABLES:
            c = lsh.candidate_counts(vectors, proj[:t], bl).agg(F.avg("candidates").alias("mean_candidates")).select(
                F.lit(float(bl)).alias("bucket_length"), F.lit(t).alias("num_tables"), "mean_candidates"
            )
            counts = c if counts is None else counts.unionByName(c)
    result = counts.join(per_setting, ["bucket_length", "num_tables"], "left").select(
        "bucket_length",
        F.col("num_tables").cast("int"),
        (F.coalesce("hit_total", F.lit(0)) / F.lit(float(max(n_exact * n_files, 1)))).alias("recall_at_k"),
        "mean_candidates",
        F.coalesce("short_results", F.lit(0)).cast("bigint").alias("short_results"),
    )
    good = F.col("recall_at_k") >= TUNING_RECALL
    pick = Window.orderBy(
        F.when(good, 0).otherwise(1),
        F.when(good, F.col("mean_candidates")),
        F.when(~good, -F.col("recall_at_k")),
        F.when(~good, F.col("mean_candidates")),
        "num_tables",
        F.col("bucket_length").desc(),
    )
    return result.withColumn("chosen", F.row_number().over(pick) == 1)
