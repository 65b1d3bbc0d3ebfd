"""Catalogue operators: joining audio files to track metadata and auditing both sides.

Everything here is declarative DataFrame code: per-id reductions are partial aggregates (map-side
combine, so a track id holding a large share of rows costs one row per task before the shuffle) and
file/metadata matching is an equi-join on the integer track id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonicframe.functions import paths

CATALOG_EXTENSIONS = ("mp3", "wav")


def file_keys(files: DataFrame, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Keys of every file: relative_path, file, stem, track_id, padded_id, lookup_name."""
    base = files.select(
        paths.relative_path("path", root).alias("relative_path"),
        paths.basename("path").alias("file"),
    ).withColumn("stem", paths.stem("file"))
    return base.select(
        "relative_path",
        "file",
        "stem",
        paths.track_id_of_stem("stem").alias("track_id"),
        paths.padded_id(paths.track_id_of_stem("stem")).alias("padded_id"),
        paths.lookup_name("stem").alias("lookup_name"),
    )


def candidate_files(files: DataFrame, extensions=CATALOG_EXTENSIONS, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Catalogue candidates (by extension) with their relative path, basename and track id (or null)."""
    listed = files.select("path").where(paths.has_extension("path", extensions))
    return listed.select(
        paths.relative_path("path", root).alias("relative_path"),
        paths.basename("path").alias("file_name"),
    ).withColumn("track_id", paths.track_id_of_name("file_name"))


def first_metadata_row(tracks: DataFrame) -> DataFrame:
    """One metadata row per track id: smallest title, then artist, then album, nulls last.

    Expressed as ``min`` over a struct so it aggregates partially before the shuffle.
    """
    key = F.struct(
        F.col("track_title").isNull().alias("t0"),
        F.col("track_title").alias("t1"),
        F.col("artist_name").isNull().alias("a0"),
        F.col("artist_name").alias("a1"),
        F.col("album_title").isNull().alias("b0"),
        F.col("album_title").alias("b1"),
    )
    best = tracks.groupBy("track_id").agg(F.min(key).alias("m"))
    return best.select(
        "track_id",
        F.col("m.b1").alias("album_title"),
        F.col("m.a1").alias("artist_name"),
        F.col("m.t1").alias("track_title"),
    )


def track_catalog(files: DataFrame, tracks: DataFrame, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Browsable catalogue: .mp3/.wav files with a numeric name joined to their track's metadata."""
    cands = candidate_files(files, CATALOG_EXTENSIONS, root).where(F.col("track_id").isNotNull())
    meta = first_metadata_row(tracks.select("track_id", "track_title", "artist_name", "album_title"))
    return cands.join(meta, "track_id", "inner").select(
        "relative_path", "file_name", "track_id", "album_title", "artist_name", "track_title"
    )


def audio_files_without_metadata(
    files: DataFrame, tracks: DataFrame, root: str = paths.DEFAULT_CORPUS_ROOT
) -> DataFrame:
    """Catalogue candidates the catalogue cannot show, with the reason."""
    cands = candidate_files(files, CATALOG_EXTENSIONS, root)
    ids = tracks.select("track_id").where(F.col("track_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    joined = cands.join(ids, "track_id", "left")
    return joined.where(F.col("known").isNull()).select(
        "relative_path",
        F.col("file_name").alias("file"),
        F.when(F.col("track_id").isNull(), F.lit("non_numeric_stem")).otherwise(F.lit("no_metadata")).alias("reason"),
    )


def metadata_without_audio(files: DataFrame, tracks: DataFrame, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Track ids with metadata rows but no .mp3/.wav file, with their metadata row count."""
    have = candidate_files(files, CATALOG_EXTENSIONS, root).select("track_id").where(F.col("track_id").isNotNull())
    counts = tracks.groupBy("track_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(have, "track_id", "left_anti").select("track_id", "n_rows")


def track_listing(tracks: DataFrame) -> DataFrame:
    """Every metadata row as the index page shows it: file_name (decimal id), title, artist, album."""
    return tracks.select(
        F.col("track_id").cast("string").alias("file_name"),
        F.col("track_title").alias("title"),
        F.col("artist_name").alias("artist"),
        F.col("album_title").alias("album"),
    )


METADATA_COLUMNS = (
    "track_id",
    "album_id",
    "album_title",
    "artist_id",
    "artist_name",
    "track_title",
    "track_number",
    "track_duration",
    "track_genres",
    "track_listens",
    "track_date_created",
    "track_language_code",
    "track_explicit",
)


def metadata_conflicts(tracks: DataFrame) -> DataFrame:
    """Track ids with several metadata rows: row count, distinct rows and the columns that disagree.

    A column disagrees when its non-null values differ (``min <> max``) or nulls mix with values; both
    tests are partial aggregates, so no per-column distinct aggregation is needed.
    """
    others = sorted(c for c in METADATA_COLUMNS if c != "track_id")
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*METADATA_COLUMNS)).alias("n_distinct")]
    for c in others:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}"), F.count(c).alias(f"nn_{c}")]
    grouped = tracks.groupBy("track_id").agg(*aggs).where(F.col("n_rows") > 1)
    flags = []
    for c in others:
        nn = F.col(f"nn_{c}")
        differs = (F.col(f"mn_{c}") != F.col(f"mx_{c}")) | ((nn > 0) & (nn < F.col("n_rows")))
        flags.append(F.when(differs, F.lit(c)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return grouped.select("track_id", "n_rows", "n_distinct", differing.alias("differing"))


def find_artists(artists: DataFrame, probes: DataFrame) -> DataFrame:
    """For each distinct probe ``name``: whether an artist name equals it ignoring case (full Unicode lower-casing)."""
    known = (
        artists.select(F.lower("artist_name").alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
        .withColumn("found", F.lit(True))
    )
    asked = probes.select("name").where(F.col("name").isNotNull()).distinct().withColumn("key", F.lower("name"))
    return asked.join(known, "key", "left").select("name", F.coalesce("found", F.lit(False)).alias("found"))


def resolve_paths(rows: DataFrame, files: DataFrame, name_col: str, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Attach to each row the smallest relative path of a file whose basename equals ``name_col``.

    Rows whose name has no file are dropped; other columns (ranks included) are kept as they are.
    The file side is reduced to one row per basename before the join.
    """
    located = (
        files.select(paths.basename("path").alias("_name"), paths.relative_path("path", root).alias("relative_path"))
        .groupBy("_name")
        .agg(F.min("relative_path").alias("relative_path"))
    )
    return rows.join(located, rows[name_col] == located["_name"], "inner").drop("_name")


def feature_coverage(tracks: DataFrame, files: DataFrame, validated_docs: DataFrame,
                     root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Per catalogue track id: whether an audio file and a (valid) feature document exist.

    ``validated_docs`` holds ``file, valid`` per stored document. Files and documents map to ids by
    numeric stem; both sides are reduced to one row per id (partial aggregates) before the joins.
    Returns ``track_id, has_audio, has_features, has_valid_features, n_docs``.
    """
    ids = tracks.select("track_id").where(F.col("track_id").isNotNull()).distinct()
    audio = (
        candidate_files(files, CATALOG_EXTENSIONS, root).select("track_id").where(F.col("track_id").isNotNull())
        .distinct().withColumn("has_audio", F.lit(True))
    )
    docs = (
        validated_docs.withColumn("track_id", paths.track_id_of_name("file")).where(F.col("track_id").isNotNull())
        .groupBy("track_id").agg(F.count(F.lit(1)).alias("n_docs"), F.max("valid").alias("any_valid"))
    )
    joined = ids.join(audio, "track_id", "left").join(docs, "track_id", "left")
    n = F.coalesce("n_docs", F.lit(0)).cast("bigint")
    return joined.select(
        "track_id",
        F.coalesce("has_audio", F.lit(False)).alias("has_audio"),
        (n > 0).alias("has_features"),
        F.coalesce("any_valid", F.lit(False)).alias("has_valid_features"),
        n.alias("n_docs"),
    )
