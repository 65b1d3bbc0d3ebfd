"""A table kept in parts, of which merging new rows rewrites only those that the new rows fall in.

Layout: ``data/<n>-<random>/part=<p>`` holds rows, ``snapshots/<n>`` says in which folder each part lies
now. A snapshot counts once it is complete, so readers see all of a merge or nothing of it, and go on
reading the old files meanwhile. A merge that stops halfway leaves files that no snapshot names, and can
simply be run again. One writer at a time: a second one fails when it stores its snapshot.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from sonicframe.session import path_exists
from sonicframe.sources import tables

PART = "part"


def snapshot(spark: SparkSession, location: str) -> tuple[int, dict[int, str]]:
    """Number of the newest complete snapshot and the folder of every part; (0, {}) for a new table."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(os.path.join(location, "snapshots"))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    for number in sorted((int(n) for n in names if n.isdigit()), reverse=True):
        stored = os.path.join(location, "snapshots", str(number))
        if path_exists(spark, os.path.join(stored, "_SUCCESS")):
            rows = spark.read.schema("part bigint, folder string").parquet(stored).collect()
            return number, {r["part"]: r["folder"] for r in rows}
    return 0, {}


def _read(spark: SparkSession, location: str, parts: dict[int, str], schema: str) -> DataFrame:
    paths = [os.path.join(location, "data", folder, f"{PART}={part}") for part, folder in sorted(parts.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """All rows of the newest snapshot; an empty table if there is none."""
    return _read(spark, location, snapshot(spark, location)[1], schema)


def read_beside(rows: DataFrame, location: str, part: Column, schema: str) -> DataFrame:
    """The stored rows of the parts that ``rows`` fall in: all that may share a key with them."""
    wanted = parts_of(rows, part)
    return _read(rows.sparkSession, location, {p: f for p, f in snapshot(rows.sparkSession, location)[1].items() if p in wanted}, schema)


def parts_of(rows: DataFrame, part: Column) -> set[int]:
    return {r[PART] for r in rows.select(part.cast("bigint").alias(PART)).distinct().collect()}


def merge(
    rows: DataFrame, location: str, part: Column, schema: str, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None
) -> list[int]:
    """Merge ``rows`` into the table and return the parts that were rewritten.

    ``part`` gives a row's part from its key. ``combine(stored, new)`` makes the new content of those
    parts and keeps at least one row of each key; without it, ``rows`` replace the whole table.
    """
    spark = rows.sparkSession
    number, parts = snapshot(spark, location)
    touched = parts_of(rows, part)
    if combine:
        if not touched:
            return []
        rows = combine(_read(spark, location, {p: f for p, f in parts.items() if p in touched}, schema), rows)
    folder = f"{number + 1}-{uuid.uuid4().hex[:12]}"
    # rebalancing keeps a part's rows together but splits a part that is too large for one task
    placed = rows.withColumn(PART, part.cast("bigint")).hint("rebalance", PART)
    placed.write.partitionBy(PART).parquet(os.path.join(location, "data", folder))
    now = (parts if combine else {}) | dict.fromkeys(touched, folder)
    tables.write_table(
        spark.createDataFrame(list(now.items()), "part bigint, folder string"), os.path.join(location, "snapshots", str(number + 1)), "errorifexists"
    )
    return sorted(touched)
