"""Catalogue jobs: each reads the tables it needs from a tables folder and returns its result.

Jobs that the catalogue application serves from (the browse page) also write their result as a
table and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonicframe.functions import paths
from sonicframe.operators import catalog, features
from sonicframe.session import scratch_location
from sonicframe.sources import audio, tables


def track_catalog(spark: SparkSession, tables_dir: str, out: str | None = None, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Browsable catalogue of .mp3/.wav files with numeric names joined to their metadata, written as a table."""
    files = tables.read_table(spark, tables_dir, "audio_files")
    tracks = tables.read_table(spark, tables_dir, "raw_tracks")
    result = catalog.track_catalog(files, tracks, root)
    return tables.persist_and_reload(result, out or scratch_location(spark, "track_catalog"))


def track_listing_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metadata row as title, artist, album and file name (the streaming app's index page)."""
    return catalog.track_listing(tables.read_table(spark, tables_dir, "raw_tracks"))


def audio_file_listing(spark: SparkSession, tables_dir: str, extensions=("mp3", "wav"), root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Recursive listing of audio files with the wanted extensions; file contents are never read."""
    return audio.list_audio(tables.read_table(spark, tables_dir, "audio_files"), extensions, root)


def audio_file_keys(spark: SparkSession, tables_dir: str, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Keys tying each audio file to metadata and features."""
    return catalog.file_keys(tables.read_table(spark, tables_dir, "audio_files").select("path"), root)


def audio_files_without_metadata(spark: SparkSession, tables_dir: str, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Audio files the catalogue cannot show: non-numeric names or ids without metadata."""
    files = tables.read_table(spark, tables_dir, "audio_files")
    tracks = tables.read_table(spark, tables_dir, "raw_tracks")
    return catalog.audio_files_without_metadata(files, tracks, root)


def metadata_without_audio(spark: SparkSession, tables_dir: str, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Track ids with metadata but no audio file."""
    files = tables.read_table(spark, tables_dir, "audio_files")
    tracks = tables.read_table(spark, tables_dir, "raw_tracks")
    return catalog.metadata_without_audio(files, tracks, root)


def catalog_metadata_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids with several metadata rows and the columns on which they disagree."""
    return catalog.metadata_conflicts(tables.read_table(spark, tables_dir, "raw_tracks"))


def artist_lookup(spark: SparkSession, tables_dir: str, probes: DataFrame) -> DataFrame:
    """Whether each probe name is a known artist, ignoring letter case."""
    return catalog.find_artists(tables.read_table(spark, tables_dir, "raw_artists"), probes)


def audio_bulk_fetch(spark: SparkSession, tables_dir: str, requests: DataFrame, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Bytes of the requested files (by relative path) in one job."""
    return audio.fetch_audio(tables.read_table(spark, tables_dir, "audio_files"), requests, root)


def feature_coverage(spark: SparkSession, tables_dir: str, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """For every catalogue track: audio file present, feature documents present, one of them valid."""
    tracks = tables.read_table(spark, tables_dir, "raw_tracks")
    files = tables.read_table(spark, tables_dir, "audio_files")
    checked = features.validate(tables.read_table(spark, tables_dir, "feature_docs")).select("file", "valid")
    return catalog.feature_coverage(tracks, files, checked, root)
