"""Structured Streaming plumbing: topic sources and exactly-once batch-folder sinks.

Sources: a message topic is read either from Kafka or from Parquet files shaped like Kafka rows
(``topic, partition, offset, timestamp, timestamp_type, key, value``); both start at the earliest
offset and resume from the query's checkpoint.

Sinks: ``foreachBatch`` writes each micro-batch's outputs to ``<table>/batch_id=<n>`` with overwrite.
Spark replays a failed batch with the same id and the same rows, so a replay rewrites the same
folder: nothing is lost or written twice, whatever the stop point. Tables are read back as the
union of their batch folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe import schemas
from sonicframe.session import checkpoint_root, scratch_location

BATCH_COL = "batch_id"


def either_shape(location: str) -> str:
    """A path pattern that matches only ``location``.

    A file stream given a plain path wants a folder; given a pattern it reads a single Parquet file
    and a folder of part files alike. Patterns stay as they are.
    """
    location = location.rstrip("/")
    return location if any(c in location for c in "*?[{") else f"{location[:-1]}[{location[-1]}]"


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", name: str | None = None,
                      max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A topic as a stream from its earliest offset.

    ``fmt='kafka'`` subscribes to topic ``name`` on the servers in ``source``; ``fmt='parquet'``
    reads Kafka-shaped rows from the table ``name`` in the folder ``source``, or from ``source`` itself.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", name)
            .option("startingOffsets", "earliest")
        )
        for k, v in options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.withColumnRenamed("timestampType", "timestamp_type")
    reader = spark.readStream.schema(schemas.TOPIC).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(either_shape(os.path.join(source, name) if name else source))


def read_table_stream(spark: SparkSession, folder: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet table ``name`` in ``folder`` as a stream, in file arrival order.

    ``name`` may be a file, a folder of part files, or a pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(either_shape(os.path.join(folder, name)))


def write_batch(df: DataFrame, location: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(location, table, f"{BATCH_COL}={batch_id:012d}"))


def read_batches(spark: SparkSession, location: str, table: str, schema: str) -> DataFrame:
    """All batch folders of ``table`` with their ``batch_id``; an empty table if none was written."""
    path = os.path.join(location, table)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    return spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(path)


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Run ``process`` on every available micro-batch, then stop (``availableNow``)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_location(spark: SparkSession, location: str | None, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) for a streaming job; new folders under the checkpoint root."""
    base = location or scratch_location(spark, name)
    checkpoint_root(spark)
    return base, os.path.join(base, "_checkpoint")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the highest ``batch_id`` per key (the current value of an update-mode changelog)."""
    last = df.groupBy(*keys).agg(F.max(BATCH_COL).alias("_last"))
    return df.join(last, keys).where(F.col(BATCH_COL) == F.col("_last")).drop("_last")


def latest_batch_before(spark: SparkSession, location: str, table: str, batch_id: int | None) -> str | None:
    """Folder of the highest batch of ``table`` below ``batch_id`` (any batch when None), or None."""
    path = os.path.join(location, table)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    best = None
    prefix = f"{BATCH_COL}="
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(prefix):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        b = int(name[len(prefix):])
        if (batch_id is None or b < batch_id) and (best is None or b > best[0]):
            best = (b, status.getPath().toString())
    return None if best is None else best[1]
