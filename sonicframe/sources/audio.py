"""Audio corpus sources: file listings and bulk byte fetches.

A corpus is a DataFrame shaped like Spark's ``binaryFile`` source (``path``, ``modificationTime``,
``length``, ``content``). Listing jobs select only the metadata columns so the bytes are never read;
fetch jobs read ``content`` for the requested files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.functions import paths


def binary_files(spark: SparkSession, folder: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """List a folder of audio files as ``binaryFile`` rows; ``glob`` filters names before reading."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def list_audio(files: DataFrame, extensions=("mp3", "wav"), root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Every file whose basename ends in '.' plus one of ``extensions`` (case-sensitive), without content.

    Returns ``path, relative_path, file, extension, length, modification_time``.
    """
    exts = list(extensions)
    listed = files.select("path", "length", "modificationTime").where(paths.has_extension("path", exts))
    return listed.select(
        "path",
        paths.relative_path("path", root).alias("relative_path"),
        paths.basename("path").alias("file"),
        paths.matched_extension("path", exts).alias("extension"),
        "length",
        F.col("modificationTime").alias("modification_time"),
    )


def fetch_audio(files: DataFrame, requests: DataFrame, root: str = paths.DEFAULT_CORPUS_ROOT) -> DataFrame:
    """Bytes of the files named by ``requests.relative_path``, matched exactly under ``root``.

    Requests are deduplicated and turned into full paths first, so the join key is the table's own
    ``path`` column and a short request list becomes a broadcast hash join chosen by the optimizer.
    Returns ``relative_path, length, content``; unmatched requests give no row.
    """
    wanted = (
        requests.select("relative_path")
        .where(F.col("relative_path").isNotNull())
        .distinct()
        .withColumn("path", F.concat(F.lit(root), F.col("relative_path")))
    )
    return wanted.join(files.select("path", "length", "content"), "path", "inner").select(
        "relative_path", "length", "content"
    )
