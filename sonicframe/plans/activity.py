"""Listening-activity, genre and collaborative-filtering jobs.

The batch jobs here take the clean event table as it ``play_event_ingest`` leaves it; computing it
in batch from the raw events gives the same table, so they read the raw events and clean them.
"""

from __future__ import annotations

import itertools
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonicframe.functions import paths
from sonicframe.operators import artists, collaborative, evaluation, events, genres, neighbors, next_tracks, sorted_neighbors
from sonicframe.plans import recommend
from sonicframe.session import scratch_location
from sonicframe.sources import tables

SPLIT = "2026-05-18T00:00:00Z"


def clean_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.read_table(spark, tables_dir, "play_events")
    tracks = tables.read_table(spark, tables_dir, "raw_tracks")
    return events.clean_events(raw, tracks)


def unique_event_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean events without their flags, for jobs that need no catalogue join."""
    return events.unique_events(tables.read_table(spark, tables_dir, "play_events"))


def user_track_interactions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Implicit-feedback row per (user, track), written as the training table."""
    result = events.interactions(unique_event_table(spark, tables_dir))
    return tables.persist_and_reload(result, out or scratch_location(spark, "user_track_interactions"))


def track_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, listeners, likes, skip rate and rank per track."""
    return events.popularity(unique_event_table(spark, tables_dir), tables.read_table(spark, tables_dir, "raw_tracks"))


def listening_sessions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """When each listening session began and ended, what was heard in it, and how it ended."""
    result = events.sessions(clean_event_table(spark, tables_dir))
    return tables.persist_and_reload(result, out or scratch_location(spark, "listening_sessions"))


def session_aware_recommend(spark: SparkSession, tables_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """What each user may want to play next in the current session, written as a table."""
    clean = tables.persist_and_reload(clean_event_table(spark, tables_dir), scratch_location(spark, "clean_events"))
    return tables.persist_and_reload(next_tracks.recommend_next(clean, k), out or scratch_location(spark, "next_tracks"))


def similar_artists(spark: SparkSession, tables_dir: str, k: int = 10, out: str | None = None) -> DataFrame:
    """The artists that share most of each artist's listeners; the merged artist ids are stored beside them."""
    location = out or scratch_location(spark, "similar_artists")
    tracks = tables.read_table(spark, tables_dir, "raw_tracks")
    merged = artists.merge_artists(tables.read_table(spark, tables_dir, "raw_artists"), tracks)
    merged = tables.persist_and_reload(merged, os.path.join(location, "artist_ids"))
    found = artists.similar_artists(unique_event_table(spark, tables_dir), tracks, merged, k)
    return tables.persist_and_reload(found, os.path.join(location, "similar"))


def track_files(vectors: DataFrame) -> DataFrame:
    """Index files mapped to track ids (numeric stems); several files of one id keep the smallest."""
    keyed = vectors.withColumn("track_id", paths.track_id_of_name("file")).where(F.col("track_id").isNotNull())
    return keyed.groupBy("track_id").agg(F.min_by(F.struct("file", "scaled"), F.col("file")).alias("f")).select(
        "track_id", F.col("f.file").alias("file"), F.col("f.scaled").alias("scaled")
    )


def taste_vectors(played: DataFrame, per_track: DataFrame) -> DataFrame:
    """Mean scaled vector of each user's distinct played tracks that have one: ``user_id, n_tracks, taste``."""
    joined = played.join(per_track.select("track_id", "scaled"), "track_id", "inner")
    n = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_tracks"))
    dims = joined.select("user_id", F.posexplode("scaled").alias("dim", "x")).groupBy("user_id", "dim").agg(
        F.avg("x").alias("x")
    )
    taste = dims.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("dim", "x"))).alias("t")).select(
        "user_id", F.transform("t", lambda s: s["x"]).alias("taste")
    )
    return n.join(taste, "user_id", "inner").select("user_id", "n_tracks", "taste")


def user_taste_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's taste: the mean scaled feature vector of the distinct tracks they played."""
    idx = recommend.serving_index(spark, tables_dir)
    played = events.played_tracks(unique_event_table(spark, tables_dir))
    return taste_vectors(played, track_files(idx.vectors))


def recommend_from_taste(taste: DataFrame, played: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """k nearest index files to each user's taste, skipping files of tracks the user played.

    Exact. Vectors of one component are searched in their order, which looks up a few files per user however
    many were played. Returns ``user_id, rank, file, track_id, distance``.
    """
    keyed = vectors.withColumn("track_id", paths.track_id_of_name("file"))
    played_files = played.join(keyed.select("file", "track_id").where(F.col("track_id").isNotNull()), "track_id", "inner")
    played_files = played_files.select("user_id", "file")
    if vectors.agg(F.max(F.size("scaled"))).first()[0] == 1:
        found, left = sorted_neighbors.nearest_free(
            taste.select(F.col("user_id").alias("query"), F.col("taste")[0].alias("x")), played_files.toDF("query", "key"),
            vectors.select(F.col("file").alias("key"), F.col("scaled")[0].alias("x")), k,
        )
        found = found.toDF("user_id", "rank", "file", "distance")
        if not left.isEmpty():
            rest = taste.join(left, F.col("user_id") == F.col("query"), "left_semi")
            found = found.unionByName(nearest_unplayed(rest, played_files, vectors, k))
    else:
        found = nearest_unplayed(taste, played_files, vectors, k)
    return found.join(keyed.select("file", "track_id"), "file").select("user_id", F.col("rank").cast("int"), "file", "track_id", "distance")


def nearest_unplayed(taste: DataFrame, played_files: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, file, distance`` of the k nearest files that each user has not played, for vectors of any length.

    Each user asks for k plus the number of index files of tracks they played, which always leaves k
    unplayed ones after the exclusion; all users are answered by one band join with a per-user neighbour count.
    """
    n_played = played_files.groupBy("user_id").agg(F.count(F.lit(1)).alias("np"))
    sized = taste.join(n_played, "user_id", "left").withColumn("_ask", F.lit(k) + F.coalesce("np", F.lit(0)))
    sized = sized.persist(StorageLevel.MEMORY_AND_DISK)
    widest = sized.agg(F.max("_ask")).first()[0]
    if widest is None:
        return taste.sparkSession.createDataFrame([], "user_id bigint, rank int, file string, distance double")
    found = neighbors.exact_knn(
        sized.withColumn("user_key", F.col("user_id").cast("string")), vectors, k,
        query_key="user_key", corpus_key="file", query_vec="taste", corpus_vec="scaled",
        out_query="user_key", out_neighbor="file", query_k="_ask", max_k=int(widest),
    )
    sized.unpersist()
    found = found.select(F.col("user_key").cast("bigint").alias("user_id"), "file", "distance")
    order = Window.partitionBy("user_id").orderBy(F.round("distance", neighbors.ROUND_DECIMALS), "file")
    ranked = found.join(played_files, ["user_id", "file"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", "file", "distance")


def activity_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Batch form of the real-time recommendations: nearest unplayed tracks to each user's taste."""
    idx = recommend.serving_index(spark, tables_dir)
    played = events.played_tracks(unique_event_table(spark, tables_dir))
    taste = taste_vectors(played, track_files(idx.vectors))
    return recommend_from_taste(taste, played, idx.vectors, k)


def recommendation_evaluation(spark: SparkSession, tables_dir: str, recs: DataFrame, split: str = SPLIT) -> DataFrame:
    """Precision, recall and NDCG at 5 and 10 of ``recs`` against listening after ``split``."""
    relevant = evaluation.relevant_tracks(clean_event_table(spark, tables_dir), split)
    return evaluation.evaluate(recs, relevant)


def genre_hierarchy_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every genre's top-level genre, depth and path."""
    return genres.resolve_roots(tables.read_table(spark, tables_dir, "genres"))


def genre_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue tracks and clean plays rolled up to top-level genres."""
    g = tables.read_table(spark, tables_dir, "genres")
    tracks = tables.read_table(spark, tables_dir, "raw_tracks")
    return genres.genre_track_counts(g, tracks, clean_event_table(spark, tables_dir))


def genre_agreement_at_k(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Share of each file's k nearest other files sharing one of its top-level genres, averaged."""
    idx = recommend.serving_index(spark, tables_dir)
    roots = genres.resolve_roots(tables.read_table(spark, tables_dir, "genres"))
    tr = genres.track_roots(tables.read_table(spark, tables_dir, "raw_tracks"), roots)
    per_track = tr.groupBy("track_id").agg(F.collect_set("root_id").alias("roots"))
    files = idx.vectors.select("file").withColumn("track_id", paths.track_id_of_name("file"))
    file_roots = files.join(per_track, "track_id", "inner").select("file", "roots")
    nbrs = neighbors.exact_knn(idx.vectors, idx.vectors, k, query_vec="scaled", corpus_vec="scaled", exclude_self=True)
    q = nbrs.join(file_roots, "file", "inner")
    n = file_roots.select(F.col("file").alias("neighbor"), F.col("roots").alias("nroots"))
    scored = q.join(n, "neighbor", "left").withColumn(
        "agree", F.coalesce(F.arrays_overlap("roots", "nroots"), F.lit(False)).cast("double")
    )
    per_q = scored.groupBy("file").agg(F.avg("agree").alias("a"))
    queries = file_roots.join(per_q, "file", "left")
    return queries.agg(F.count(F.lit(1)).alias("queries"), F.avg(F.coalesce("a", F.lit(0.0))).alias("mean_agreement")).select(
        F.lit(k).alias("k"), "queries", "mean_agreement"
    )


def als_recommend(spark: SparkSession, tables_dir: str, factors: int = 10, reg: float = 0.1, alpha: float = 1.0,
                  k: int = 10, out: str | None = None, setting: str | None = None) -> DataFrame:
    """Collaborative recommendations for every user; the model and recommendations are stored.

    ``setting`` may name the folder where ``als_tuning`` stored its chosen parameters.
    """
    if setting:
        chosen = spark.read.parquet(setting).first()
        factors, reg, alpha = int(chosen["factors"]), float(chosen["reg"]), float(chosen["alpha"])
    location = out or scratch_location(spark, "als_recommend")
    inter = events.interactions(unique_event_table(spark, tables_dir))
    obs = tables.persist_and_reload(collaborative.observations(inter), os.path.join(location, "observations"))
    model = collaborative.fit(obs, factors, reg, alpha)
    model.write().overwrite().save(os.path.join(location, "model"))
    recs = collaborative.recommend_unplayed(model, obs, k)
    return tables.persist_and_reload(recs, os.path.join(location, "recommendations"))


TUNING_FACTORS = (8, 16, 32)
TUNING_REG = (0.01, 0.1, 1.0)
TUNING_ALPHA = (1.0, 10.0, 40.0)
#: Settings are trained side by side, so each needs only as many blocks as its observations fill.
BLOCK_OBSERVATIONS = 250_000


def als_tuning(spark: SparkSession, tables_dir: str, split: str = SPLIT, out: str | None = None,
               parallelism: int = 8) -> DataFrame:
    """Grid over factors, regularization and confidence weight scored by NDCG@10 after ``split``.

    The clean events, the training interactions and the relevant tracks are written once; up to ``parallelism``
    settings are fitted and scored at the same time as concurrent Spark jobs, as MLlib's tuners do.
    """
    clean = tables.persist_and_reload(clean_event_table(spark, tables_dir), scratch_location(spark, "clean_events"))
    train = evaluation.training_events(clean, split)
    obs = tables.persist_and_reload(
        collaborative.observations(events.interactions(train)), scratch_location(spark, "als_training")
    )
    relevant = tables.persist_and_reload(
        evaluation.relevant_tracks(clean, split), scratch_location(spark, "als_relevant")
    )
    blocks = -(-obs.count() // BLOCK_OBSERVATIONS) or 1

    def score(setting):
        factors, reg, alpha = setting
        model = collaborative.fit(obs, factors, reg, alpha, blocks=blocks)
        recs = collaborative.recommend_unplayed(model, obs, 10)
        scores = evaluation.evaluate(recs, relevant, cutoffs=(10,)).first()
        ndcg = float(scores["ndcg"]) if scores and scores["ndcg"] is not None else 0.0
        return factors, float(reg), float(alpha), ndcg

    # The longest trainings come first, so that none is left over at the end.
    grid = list(itertools.product(sorted(TUNING_FACTORS, reverse=True), TUNING_REG, TUNING_ALPHA))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(score, grid))
    df = spark.createDataFrame(rows, "factors int, reg double, alpha double, ndcg_at_10 double")
    pick = Window.orderBy(F.col("ndcg_at_10").desc(), "factors", F.col("reg").desc(), "alpha")
    result = df.withColumn("chosen", F.row_number().over(pick) == 1)
    location = out or scratch_location(spark, "als_tuning")
    tables.write_table(result.where("chosen").select("factors", "reg", "alpha"), os.path.join(location, "chosen"))
    return result
