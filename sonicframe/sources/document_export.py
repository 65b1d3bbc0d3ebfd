"""Feature documents from a document store's JSON export: text files with one document per line.

Exports write plain numbers as JSON numbers and everything JSON cannot say as a typed object: ids as
``{"$oid": ...}``, NaN and infinities as ``{"$numberDouble": ...}``. The strict form of the same format
wraps all numbers (``$numberDouble``, ``$numberInt``, ``$numberLong``); both are read. Lines are parsed with a declared
schema in which a matrix element is the text of its JSON value, so no type is guessed from the data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonicframe import schemas

MATRICES = ("mfcc", "spectral_centroid", "zero_crossing_rate")
_LINE = "_id variant, file variant, " + ", ".join(f"{m} array<array<string>>" for m in MATRICES) + ", _bad string"
_NUMBER = r'^\{"\$number(?:Double|Int|Long)":"([^"]*)"\}$'


class Export(NamedTuple):
    """``documents`` as the feature store has them; ``rejects``: the text of all other lines (``line, error``)."""

    documents: DataFrame
    rejects: DataFrame


def _plain(element: Column) -> Column:
    """The number's text, without the object that names its type."""
    return F.when(element.startswith("{"), F.regexp_extract(element, _NUMBER, 1)).otherwise(element)


def _numbers(matrix: Column) -> Column:
    return F.transform(matrix, lambda row: F.transform(row, lambda x: _plain(x).try_cast("double")))


def _odd_element(matrix: Column) -> Column:
    """Whether an element is neither null nor a number."""
    return F.coalesce(F.exists(F.flatten(F.filter(matrix, lambda r: r.isNotNull())), lambda x: x.isNotNull() & _plain(x).try_cast("double").isNull()), F.lit(False))


def parse_lines(lines: DataFrame) -> Export:
    """Split text lines (``value``) into feature documents and everything else.

    A feature document is an object whose ``_id`` is an object id or a string, whose ``file`` is a string,
    and whose matrices are null, missing, or lists of rows of numbers. Null rows and elements stay null.
    Other members and the order of members don't matter. Blank lines are neither documents nor rejects.
    """
    read = lines.where(~F.col("value").rlike(r"^\s*$")).select(
        "value", F.from_json("value", _LINE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"}).alias("d")
    )
    id_kind, file_kind = F.schema_of_variant("d._id"), F.schema_of_variant("d.file")
    typed = id_kind.isin("STRING", "OBJECT<`$oid`: STRING>")
    # with a 0 behind it, the line makes a list of two only if it holds one JSON value and nothing else
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit(",0]"))) == 2, F.lit(False))
    error = (
        F.when(~alone | F.col("d._bad").isNotNull(), "not_a_document")
        .when(~F.coalesce(typed, F.lit(False)), "no_id")
        .when(~F.coalesce(file_kind == "STRING", F.lit(False)), "no_file")
        .when(_odd_element(F.col("d.mfcc")) | _odd_element(F.col("d.spectral_centroid")) | _odd_element(F.col("d.zero_crossing_rate")), "not_a_number")
    )
    checked = read.withColumn("error", error)
    name = F.when(id_kind == "STRING", F.variant_get("d._id", "$", "string")).otherwise(F.try_variant_get("d._id", '$["$oid"]', "string"))
    documents = checked.where(F.col("error").isNull()).select(
        name.alias("_id"), F.variant_get("d.file", "$", "string").alias("file"), *(_numbers(F.col(f"d.{m}")).alias(m) for m in MATRICES)
    )
    return Export(documents, checked.where(F.col("error").isNotNull()).select(F.col("value").alias("line"), "error"))


def read_export(spark: SparkSession, path: str) -> Export:
    """Read all export files under ``path``."""
    return parse_lines(spark.read.text(path))


def write_export(docs: DataFrame, path: str) -> None:
    """Write feature documents as an export, one JSON object per line."""

    def element(x: Column) -> Column:
        name = F.when(F.isnan(x), "NaN").when(x > 0, "Infinity").otherwise("-Infinity")
        odd = F.isnan(x) | (F.abs(x) == float("inf"))
        return F.when(x.isNull(), "null").when(odd, F.concat(F.lit('{"$numberDouble": "'), name, F.lit('"}'))).otherwise(x.cast("string"))

    def row(r: Column) -> Column:
        return F.when(r.isNull(), "null").otherwise(F.concat(F.lit("["), F.array_join(F.transform(r, element), ", "), F.lit("]")))

    def member(name: str) -> Column:
        rows = F.concat(F.lit("["), F.array_join(F.transform(name, row), ", "), F.lit("]"))
        return F.concat(F.lit(f', "{name}": '), F.coalesce(rows, F.lit("null")))

    head = F.to_json(F.struct(F.struct(F.col("_id").alias("$oid")).alias("_id"), "file"))
    line = F.concat(F.regexp_replace(head, r"\}$", ""), *(member(m) for m in MATRICES), F.lit("}"))
    docs.select(*schemas.FEATURE_DOCS.fieldNames()).select(line.alias("value")).write.text(path)
