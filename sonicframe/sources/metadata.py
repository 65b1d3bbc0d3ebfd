"""Metadata exports in headed CSV: quoted commas, doubled quotes and embedded newlines.

Records may span lines, so the reader parses whole files (``multiLine``); a file is then one split,
which is why exports are converted to Parquet once and queried from there. The declared schema
is enforced with ``FAILFAST``: a record that does not fit fails the read instead of becoming null.

An empty quoted field is the empty string and an empty unquoted field is null. Spark maps any
field equal to ``nullValue`` to null, so it is set to a NUL character, which text never holds;
unquoted empty fields are null regardless. Whitespace is never trimmed.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonicframe import schemas

# Stand-in null marker: a field equal to it would read as null, and text never holds a NUL.
NEVER_IN_TEXT = "\u0000"


def header_schema(spark: SparkSession, path: str) -> T.StructType:
    """All-text schema from the header line of the first CSV file under ``path`` (no type inference)."""
    first = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).schema
    return T.StructType([T.StructField(f.name, T.StringType()) for f in first.fields])


def read_csv(spark: SparkSession, path: str, schema=schemas.RAW_TRACKS) -> DataFrame:
    """Read a headed CSV export with ``schema``; ``schema=None`` reads every column as text."""
    if schema is None:
        schema = header_schema(spark, path)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", NEVER_IN_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def ingest_csv(spark: SparkSession, path: str, out: str, expected_records: int | None = None,
               schema=schemas.RAW_TRACKS) -> DataFrame:
    """Read a CSV export with ``schema``, write it as Parquet and check record counts in and out."""
    df = read_csv(spark, path, schema)
    df.write.mode("overwrite").parquet(out)
    result = spark.read.schema(schema).parquet(out)
    n_out = result.count()
    if expected_records is not None and n_out != expected_records:
        raise ValueError(f"CSV ingest read {n_out} records, expected {expected_records}")
    return result


def csv_line(df: DataFrame):
    """One CSV record per row: text quoted with inner quotes doubled, numbers bare, nulls empty."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            fields.append(F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))))
        else:
            fields.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat_ws(",", *fields)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV export, every part file starting with the header line.

    Records are built with column expressions; only the header is added per partition.
    """
    header = ",".join(df.columns)
    lines = df.select(csv_line(df).alias("line")).rdd.map(lambda r: r[0])
    lines.mapPartitions(lambda it: itertools.chain([header], it)).saveAsTextFile(path)
