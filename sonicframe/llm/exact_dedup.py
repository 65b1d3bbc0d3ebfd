"""Exact deduplication as a stateful stream over arriving document files.

The stream keeps one entry per distinct text in a disk-backed state store, without expiry: the
text's digest, the id that stays, and where that row lies (file and row number). Every text whose
digest was seen is then compared, byte for byte, with the text that stays.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe.llm.text import lower_ascii
from sonicframe.session import scratch_location
from sonicframe.sources.tables import persist_and_reload
from sonicframe.streaming.runtime import either_shape

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition's store would otherwise reserve several MB of disk for logs, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set session options while a query starts, which takes them over, and put the old ones back."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _keyed(rows: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    place = F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.select(place.alias("place"), digest(lower_ascii(F.coalesce(F.col(text_col), F.lit("")))).alias("digest"))


def update_seen(
    spark: SparkSession, location: str, store: str, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Take in the files of ``location`` that ``store`` has not seen: (digest, keep, n) of all texts so far.

    ``store`` is a folder in shared storage that holds the stream's state. Later calls read only
    new files. ``keep`` is the place (id, file, row) of the row that stays, ``n`` the number of copies.
    """
    rows = spark.readStream.schema(spark.read.parquet(location).schema).parquet(either_shape(location))
    seen = _keyed(rows, id_col, text_col, digest).groupBy("digest").agg(F.max("place").alias("keep"), F.count("*").alias("n"))
    changes = os.path.join(store, "changes")

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch={number}"))

    writer = seen.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
    with _settings(spark, STATE_STORE):
        query = writer.option("checkpointLocation", os.path.join(store, "state")).start()
    query.awaitTermination()
    latest = spark.read.schema(seen.schema).parquet(changes).groupBy("digest").agg(F.max(F.struct("n", "keep")).alias("s"))
    return latest.select("digest", "s.keep", "s.n")


def exact_duplicates(
    spark: SparkSession, location: str, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = sha256, store: str | None = None,
) -> DataFrame:
    """Group equal texts of a Parquet table: (id, keep_id, group_size, kept, digest), one row per row.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The row with the
    largest id stays; among rows that repeat that id, the last by file and row number. A null id is
    smaller than all others. Two texts that share a digest but differ form groups of their own.
    """
    seen = persist_and_reload(
        update_seen(spark, location, store or scratch_location(spark, "seen-texts"), id_col, text_col, digest),
        scratch_location(spark, "seen-latest"),
    )
    table = spark.read.parquet(location)
    rows = persist_and_reload(
        _keyed(table, id_col, text_col, digest).join(seen, "digest"), scratch_location(spark, "text-groups")
    )
    # Full texts of the rows in groups, each beside the text that stays.
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    texts = table.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), F.col(text_col))
    hits = rows.where("n > 1").select("digest", "place", "keep", F.col("place.file").alias("file"), F.col("place.row").alias("row"))
    full = texts.join(hits, ["file", "row"]).select("digest", "place", "keep", text.alias("text"))
    stays = full.where("place = keep").select("digest", F.col("text").alias("kept_text"))
    others = persist_and_reload(
        full.where("place <> keep").join(stays, "digest").where("text <> kept_text").select("digest", "place", "text"),
        scratch_location(spark, "digest-clashes"),
    )
    if not others.isEmpty():
        apart = others.groupBy("digest", "text").agg(F.max("place").alias("own_keep"), F.count("*").alias("own_n"))
        apart = others.join(apart, ["digest", "text"]).select("place", "own_keep", "own_n")
        moved = others.groupBy("digest").agg(F.count("*").alias("moved"))
        rows = rows.join(apart, "place", "left").join(moved, "digest", "left").select(
            "digest", "place", F.coalesce("own_keep", "keep").alias("keep"),
            F.coalesce("own_n", F.col("n") - F.coalesce("moved", F.lit(0))).alias("n"),
        )
    return rows.select(
        F.col("place.id").alias(id_col), F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("place") == F.col("keep")).alias("kept"), "digest",
    )
