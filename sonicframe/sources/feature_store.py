"""The feature store: a base table of documents plus append-only, idempotent loads.

Layout under the store folder: ``base`` (documents present when the store was created) and
``loads/<digest>`` (one folder per load, named by a digest of the documents it adds). A load is
written to ``staging/<digest>`` first and renamed into ``loads/`` only when complete, so a stop at
any point leaves either the whole load or none of it; readers ignore ``staging``. Documents are
only added for files the store does not hold yet, so a rerun finds nothing new and writes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe import schemas

ID_PREFIX = "sonicframe-load"


def _fs(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs(spark, location)
    return bool(fs.exists(path))


def read_features(spark: SparkSession, location: str, fmt: str = "parquet", **options) -> DataFrame:
    """Scan a whole feature collection with the declared document schema.

    ``fmt`` names any Spark source (for example a document-store connector, with its options).
    """
    reader = spark.read.format(fmt).schema(schemas.FEATURE_DOCS)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(location)


def write_features(docs: DataFrame, location: str, fmt: str = "parquet", mode: str = "append", **options) -> None:
    """Write feature documents in bulk; use ``load`` for loads that must never store a file twice."""
    writer = docs.select(*schemas.FEATURE_DOCS.fieldNames()).write.format(fmt).mode(mode)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(location)


def create(docs: DataFrame, location: str) -> None:
    """Create a store whose base is ``docs`` (no-op if the store already exists)."""
    base = os.path.join(location, "base")
    if not _exists(docs.sparkSession, os.path.join(base, "_SUCCESS")):
        docs.select(*schemas.FEATURE_DOCS.fieldNames()).write.mode("overwrite").parquet(base)


def read(spark: SparkSession, location: str) -> DataFrame:
    """All stored documents: the base plus every completed load."""
    store = spark.read.schema(schemas.FEATURE_DOCS).parquet(os.path.join(location, "base"))
    loads = os.path.join(location, "loads")
    fs, path = _fs(spark, loads)
    if fs.exists(path):
        done = [s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()]
        for folder in sorted(done):
            store = store.unionByName(spark.read.schema(schemas.FEATURE_DOCS).parquet(folder))
    return store


def new_documents(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Documents of ``batch`` for files not in the store, one per file (the smallest relative path).

    New ids are 24 lower-case hex digits derived from the file name, so a rerun derives the same
    ids; a second derivation is used in the (practically impossible) case of a clash with a stored id.
    """
    held = store.select("file").distinct()
    fresh = batch.join(held, "file", "left_anti")
    # The smallest relative path per file is a partial aggregate, so a name repeated in many
    # folders never gathers its documents in one task.
    first = fresh.groupBy("file").agg(F.min("relative_path").alias("relative_path"))
    one = fresh.join(first, ["file", "relative_path"], "left_semi")
    id1 = F.substring(F.sha2(F.concat(F.lit(ID_PREFIX + ":1:"), F.col("file")), 256), 1, 24)
    id2 = F.substring(F.sha2(F.concat(F.lit(ID_PREFIX + ":2:"), F.col("file")), 256), 1, 24)
    stored_ids = store.select(F.col("_id").alias("_taken"))
    keyed = one.withColumn("_id1", id1).join(stored_ids, F.col("_id1") == F.col("_taken"), "left")
    return keyed.select(
        F.when(F.col("_taken").isNull(), F.col("_id1")).otherwise(id2).alias("_id"),
        "file", "mfcc", "spectral_centroid", "zero_crossing_rate",
    )


def load(spark: SparkSession, location: str, batch: DataFrame) -> DataFrame:
    """Append the batch's new documents to the store at ``location``; returns the store after the load."""
    store = read(spark, location)
    fresh = new_documents(store, batch)
    staging_root = os.path.join(location, "staging")
    probe = os.path.join(staging_root, "probe-" + os.urandom(6).hex())
    fresh.write.mode("overwrite").parquet(probe)
    written = spark.read.schema(schemas.FEATURE_DOCS).parquet(probe)
    summary = written.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("_id").cast("decimal(38,0)")).alias("h")
    ).first()
    fs, probe_path = _fs(spark, probe)
    if summary["n"]:
        digest = f"{summary['n']}-{int(summary['h']) & 0xFFFFFFFFFFFFFFFF:016x}"
        target = os.path.join(location, "loads", digest)
        fs_t, target_path = _fs(spark, target)
        if not fs_t.exists(target_path):
            fs_t.mkdirs(target_path.getParent())
            fs.rename(probe_path, target_path)
            return read(spark, location)
    fs.delete(probe_path, True)
    return read(spark, location)
