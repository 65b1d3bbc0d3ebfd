"""Readers and writers for the catalogue's Parquet tables.

Every read declares its schema. Selecting columns right after the read lets Catalyst prune the
scan (``ReadSchema``), which matters for ``audio_files`` whose ``content`` column dominates its size.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sonicframe import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one catalogue table (``genres``, ``raw_tracks``, ...) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, location: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write a result table; the format is a parameter so a document store connector can stand in."""
    df.write.format(fmt).mode(mode).save(location)


def read_written(spark: SparkSession, location: str, schema=None, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def persist_and_reload(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a table and read it back: the written table is the result and cuts lineage."""
    write_table(df, location)
    return read_written(df.sparkSession, location, schema=df.schema)
