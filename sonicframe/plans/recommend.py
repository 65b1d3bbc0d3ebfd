"""Feature-store and recommendation jobs.

Every recommendation job works from the stored index (one scaled vector per file plus scaler
bounds). A job given an index location serves from it when present and otherwise builds, stores
and reloads it, so the fit happens once rather than per request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions import paths
from sonicframe.operators import catalog, features, index, neighbors, scaling, sorted_neighbors
from sonicframe.operators import lsh as lsh_ops
from sonicframe.session import scratch_location
from sonicframe.sources import document_export, feature_store, tables

K = 5


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index.read_docs(spark, tables_dir)


def feature_doc_validation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Check every stored document; valid ones go to a clean table, the rest to a quarantine table."""
    checked = features.validate_keeping_documents(_docs(spark, tables_dir))
    location = out or scratch_location(spark, "feature_doc_validation")
    tables.write_table(checked.where("valid").drop("valid", "reasons"), os.path.join(location, "clean"))
    tables.write_table(checked.where(~F.col("valid")), os.path.join(location, "quarantine"))
    clean = spark.read.parquet(os.path.join(location, "clean")).select(
        "_id", "file", F.lit(True).alias("valid"), "n_frames", F.array().cast("array<string>").alias("reasons")
    )
    rejected = spark.read.parquet(os.path.join(location, "quarantine")).select("_id", "file", "valid", "n_frames", "reasons")
    return clean.unionByName(rejected)


def feature_collection_import(spark: SparkSession, export: str, out: str | None = None) -> DataFrame:
    """Load a document store's JSON export (a folder of text files) as a feature store for the jobs here.

    Under ``out``: ``feature_docs.parquet``, the collection as these jobs read it; ``rejects``, the text of
    lines that are not feature documents; and ``counts``, the number of lines, documents and rejects.
    """
    location = out or scratch_location(spark, "feature_collection")
    found = document_export.read_export(spark, export)
    rejects = tables.persist_and_reload(found.rejects, os.path.join(location, "rejects"))
    feature_store.write_features(found.documents, tables.table_path(location, "feature_docs"), mode="overwrite")
    stored = index.read_docs(spark, location)
    numbers = [(spark.read.text(export).count(), stored.count(), rejects.count())]
    counts = spark.createDataFrame(numbers, "lines bigint, documents bigint, rejects bigint")
    tables.write_table(counts, os.path.join(location, "counts"))
    return stored


def feature_doc_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One document per file (the earliest insert), written as the deduplicated store."""
    result = features.dedup(_docs(spark, tables_dir))
    return tables.persist_and_reload(result, out or scratch_location(spark, "feature_doc_dedup"))


def track_mean_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's one-element track vector: the mean of all its feature values."""
    return features.mean_vectors(_docs(spark, tables_dir))


def track_coefficient_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """22-value per-coefficient mean profile of each file's earliest valid document."""
    return features.coefficient_profiles(_docs(spark, tables_dir))


def corpus_minmax_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global per-dimension minimum and maximum of the corpus track vectors."""
    return scaling.fit_minmax(features.corpus_vectors(_docs(spark, tables_dir)), "vector")


_STORED_INDEXES: dict[tuple, str] = {}


def store_signature(spark: SparkSession, tables_dir: str) -> tuple:
    """Identity of the feature store as stored: every file's path, size and modification time."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(tables.table_path(tables_dir, "feature_docs"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(path, True)
    sig = []
    while files.hasNext():
        st = files.next()
        sig.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return (spark.sparkContext.applicationId, tables_dir, tuple(sorted(sig)))


def serving_index(spark: SparkSession, tables_dir: str, location: str | None = None) -> index.TrackIndex:
    """The stored index to serve from.

    With ``location``: the index stored there, built and stored first when absent. Without one:
    the index this session already stored for the same feature store (same files, sizes and
    modification times), or a newly built and stored one, so requests never refit the scaler.
    """
    if location:
        if index.exists(spark, location):
            return index.load(spark, location)
        return index.store(index.build(_docs(spark, tables_dir)), location)
    key = store_signature(spark, tables_dir)
    known = _STORED_INDEXES.get(key)
    if known and index.exists(spark, known):
        return index.load(spark, known)
    target = scratch_location(spark, "recommendation_index")
    stored = index.store(index.build(_docs(spark, tables_dir)), target)
    _STORED_INDEXES[key] = target
    return stored


def recommendation_index_build(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Build, store and reload the scaled index; returns ``file, _id, vector, scaled``."""
    built = index.build(_docs(spark, tables_dir))
    stored = index.store(built, location or scratch_location(spark, "recommendation_index"))
    return stored.vectors


def query_track_sample(spark: SparkSession, tables_dir: str, seed: int = 42, n: int = 1) -> DataFrame:
    """Reproducible uniform sample of ``n`` corpus files for a given seed: ``file, rank``."""
    corpus = features.corpus_vectors(_docs(spark, tables_dir))
    return index.sample_queries(corpus, seed, n)


def query_track_lookup(spark: SparkSession, tables_dir: str, names: DataFrame, location: str | None = None) -> DataFrame:
    """Resolve requested song names to scaled vectors, with the smallest file as fallback."""
    idx = serving_index(spark, tables_dir, location)
    return index.lookup(idx.vectors, names)


def knn_all_tracks(spark: SparkSession, tables_dir: str, k: int = K, exclude_self: bool = False, out: str | None = None) -> DataFrame:
    """The k nearest index files of every index file (exact), written as the neighbour table."""
    idx = serving_index(spark, tables_dir)
    if idx.bounds.count() == 1:
        result = sorted_neighbors.nearest_in_order(idx.vectors, k, exclude_self)
    else:
        result = neighbors.exact_knn(
            idx.vectors, idx.vectors, k, query_vec="scaled", corpus_vec="scaled", exclude_self=exclude_self
        )
    return tables.persist_and_reload(result, out or scratch_location(spark, "knn_all_tracks"))


def neighbor_path_resolution(spark: SparkSession, tables_dir: str, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Neighbour lists mapped to playable paths, keeping rank order and dropping unplayable rows."""
    nbrs = knn_all_tracks(spark, tables_dir)
    files = tables.read_table(spark, tables_dir, "audio_files").select("path")
    return catalog.resolve_paths(nbrs, files, "neighbor", root).select("file", "rank", "neighbor", "relative_path", "distance")


def recommend_for_requests(
    idx: index.TrackIndex, files: DataFrame, requests: DataFrame, k: int = K, root: str = paths.DEFAULT_CORPUS_ROOT
) -> DataFrame:
    """Answer recommendation requests (``audio_path``): the k nearest files of each request's song.

    Each request's song name is its basename's stem plus '.mp3', resolved against the index with
    the smallest file as fallback; neighbours are exact and mapped to their smallest audio path.
    Returns ``audio_path, query_file, is_fallback, rank, file, relative_path, distance``.
    """
    asked = (
        requests.select("audio_path")
        .where(F.col("audio_path").isNotNull())
        .distinct()
        .withColumn("name", paths.lookup_name(paths.stem(paths.basename("audio_path"))))
    )
    resolved = index.lookup(idx.vectors, asked.select("name"))
    queries = asked.join(resolved, "name", "inner").select(
        "audio_path", F.col("file").alias("query_file"), "is_fallback", "scaled"
    )
    distinct_queries = queries.select(F.col("query_file").alias("qf"), "scaled").distinct()
    nbrs = neighbors.exact_knn(
        distinct_queries, idx.vectors, k, query_key="qf", query_vec="scaled", corpus_vec="scaled",
        out_query="query_file", out_neighbor="file",
    )
    answers = queries.select("audio_path", "query_file", "is_fallback").join(nbrs, "query_file", "inner")
    located = catalog.resolve_paths(answers, files.select("path"), "file", root)
    return located.select("audio_path", "query_file", "is_fallback", "rank", "file", "relative_path", "distance")


def song_recommendation_exact(
    spark: SparkSession,
    tables_dir: str,
    audio_path: str = "000/000002.mp3",
    k: int = K,
    location: str | None = None,
    root: str = paths.DEFAULT_CORPUS_ROOT,
) -> DataFrame:
    """One request: the k tracks nearest the requested song, with their audio paths.

    The query vector is looked up once and inlined, so the search is a projection plus a
    distributed top-k over the stored index.
    """
    idx = serving_index(spark, tables_dir, location)
    basename = audio_path.rsplit("/", 1)[-1]
    name = (basename.rpartition(".")[0] if "." in basename else basename) + ".mp3"
    q = index.lookup(idx.vectors, spark.createDataFrame([(name,)], "name string")).first()
    if q is None:
        return spark.createDataFrame(
            [], "query_file string, is_fallback boolean, rank int, file string, relative_path string, distance double"
        )
    top = neighbors.nearest_to_vector(idx.vectors, list(q["scaled"]), k, key="file", vec="scaled")
    files = tables.read_table(spark, tables_dir, "audio_files").select("path")
    located = catalog.resolve_paths(top, files, "file", root)
    return located.select(
        F.lit(q["file"]).alias("query_file"),
        F.lit(bool(q["is_fallback"])).alias("is_fallback"),
        "rank",
        "file",
        "relative_path",
        "distance",
    )


def song_recommendation_batch(
    spark: SparkSession,
    tables_dir: str,
    requests: DataFrame,
    k: int = K,
    out: str | None = None,
    location: str | None = None,
    root: str = paths.DEFAULT_CORPUS_ROOT,
) -> DataFrame:
    """Many requests in one job against one index; answers written as a table keyed by request."""
    idx = serving_index(spark, tables_dir, location)
    files = tables.read_table(spark, tables_dir, "audio_files")
    result = recommend_for_requests(idx, files, requests, k, root)
    return tables.persist_and_reload(result, out or scratch_location(spark, "song_recommendation_batch"))


def feature_standardize(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Profiles standardized per dimension (mean 0, sample deviation 1); the statistics are stored."""
    profiles = features.coefficient_profiles(_docs(spark, tables_dir))
    stats = scaling.fit_standard(profiles, "profile")
    location = out or scratch_location(spark, "feature_standardize")
    tables.write_table(stats, os.path.join(location, "stats"))
    stats = spark.read.parquet(os.path.join(location, "stats"))
    return scaling.standardize(profiles, stats, "profile", "z").select("file", "z")


def feature_pca(spark: SparkSession, tables_dir: str, k: int = 3, out: str | None = None) -> DataFrame:
    """Leading principal components of the standardized profiles; components and variances are stored."""
    location = out or scratch_location(spark, "feature_pca")
    z = feature_standardize(spark, tables_dir, os.path.join(location, "standardize"))
    cov = scaling.covariance(z, "z").persist()
    comps, variances = scaling.principal_components(cov, k)
    total = cov.where(F.col("i") == F.col("j")).agg(F.sum("cov")).first()[0] or 0.0
    cov.unpersist()
    rows = [
        (i, [float(v) for v in comp], float(var), float(var) / total if total > 0 else None)
        for i, (comp, var) in enumerate(zip(comps, variances))
    ]
    spark.createDataFrame(rows, "component int, u array<double>, variance double, explained_ratio double").write.mode(
        "overwrite"
    ).parquet(os.path.join(location, "components"))
    return z.select("file", scaling.project("z", comps).alias("pc"))


def knn_profile_all_tracks(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """The k nearest other files of every file by standardized 22-value profiles (exact)."""
    z = feature_standardize(spark, tables_dir)
    return neighbors.exact_knn(z, z, k, query_vec="z", corpus_vec="z", exclude_self=True)


def recommend(spark: SparkSession, tables_dir: str, requests: DataFrame, k: int = K, method: str = "exact",
              location: str | None = None, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Answer ``audio_path`` requests by exact search or by LSH candidates, over one stored index.

    ``method='exact'`` ranks the whole index; ``method='lsh'`` ranks only files sharing a hash bucket
    with the query (the stored hash index at ``location`` is fitted when absent). Returns
    ``audio_path, query_file, is_fallback, rank, file, relative_path, distance``.
    """
    files = tables.read_table(spark, tables_dir, "audio_files")
    if method == "exact":
        return recommend_for_requests(serving_index(spark, tables_dir, location), files, requests, k, root)
    if method != "lsh":
        raise ValueError("method must be 'exact' or 'lsh'")
    from sonicframe.plans import lsh as lsh_plans

    location = lsh_plans.stored_hash_index(spark, tables_dir, location)
    idx, proj, bucket_length, buckets = lsh_plans.load_hash_index(spark, location)
    asked = (
        requests.select("audio_path").where(F.col("audio_path").isNotNull()).distinct()
        .withColumn("name", paths.lookup_name(paths.stem(paths.basename("audio_path"))))
    )
    resolved = index.lookup(idx.vectors, asked.select("name"))
    chosen = asked.join(resolved, "name", "inner").select("audio_path", F.col("file").alias("query_file"), "is_fallback")
    query_buckets = buckets.join(chosen.select(F.col("query_file").alias("file")).distinct(), "file", "left_semi")
    queries = query_buckets.join(idx.vectors.select("file", "scaled"), "file", "inner")
    nbrs = lsh_ops.candidate_knn(idx.vectors, buckets, k, queries=queries)
    answers = chosen.join(nbrs.withColumnRenamed("file", "query_file").withColumnRenamed("neighbor", "file"),
                          "query_file", "inner")
    located = catalog.resolve_paths(answers, files.select("path"), "file", root)
    return located.select("audio_path", "query_file", "is_fallback", "rank", "file", "relative_path", "distance")
