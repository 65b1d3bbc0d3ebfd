"""Operators over stored feature documents (one row per extraction of one file).

Per-document work (validation, means, profiles) is a narrow projection with higher-order array
functions. Per-file reductions shuffle only small keys and digests; the matrices are joined back
once by ``_id`` instead of travelling through the aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonicframe.functions import arrays

MATRICES = ("mfcc", "spectral_centroid", "zero_crossing_rate")
N_MFCC = 20
VALIDATION_REASONS = ("bad_row_count", "bad_value", "empty", "null_matrix", "ragged")


def _assess(docs: DataFrame, keep=()) -> DataFrame:
    """Validation flags of every document, keeping the extra columns ``keep``."""
    m, s, z = (F.col(c) for c in MATRICES)
    null_matrix = F.lit(False)
    for c in (m, s, z):
        null_matrix = null_matrix | c.isNull() | F.coalesce(F.exists(c, lambda r: r.isNull()), F.lit(False))
    rows_m, rows_s, rows_z = (arrays.non_null_rows(c) for c in (m, s, z))

    def row_count_is(c, rows, n):
        return F.when(c.isNotNull(), F.size(rows) != n).otherwise(F.lit(False))

    bad_rows = row_count_is(m, rows_m, N_MFCC) | row_count_is(s, rows_s, 1) | row_count_is(z, rows_z, 1)
    rows = F.concat(rows_m, rows_s, rows_z)
    lengths = F.transform(rows, lambda r: F.size(r))
    parts = docs.select(
        "_id",
        "file",
        *keep,
        null_matrix.alias("null_matrix"),
        bad_rows.alias("bad_row_count"),
        F.array_min(lengths).alias("lo"),
        F.array_max(lengths).alias("hi"),
        F.exists(
            F.flatten(rows), lambda x: x.isNull() | F.isnan(x) | (x < F.lit(0.0)) | (x > F.lit(1.0))
        ).alias("bad_value"),
    )
    flags = {
        "bad_row_count": F.col("bad_row_count"),
        "bad_value": F.col("bad_value"),
        "empty": F.coalesce(F.col("hi") == 0, F.lit(False)),
        "null_matrix": F.col("null_matrix"),
        "ragged": F.coalesce(F.col("lo") != F.col("hi"), F.lit(False)),
    }
    reasons = F.filter(F.array(*[F.when(flags[r], F.lit(r)) for r in VALIDATION_REASONS]), lambda x: x.isNotNull())
    return parts.select(
        "_id",
        "file",
        *keep,
        (F.size(reasons) == 0).alias("valid"),
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).cast("int").alias("n_frames"),
        reasons.alias("reasons"),
    )


def validate(docs: DataFrame) -> DataFrame:
    """Check every document's shape and values: ``_id, file, valid, n_frames, reasons``.

    Reasons (alphabetical): bad_row_count (mfcc not 20 rows, centroid or ZCR not 1, counting
    non-null rows of non-null matrices), bad_value (a null, NaN or out-of-[0, 1] element), empty
    (rows exist and all have length 0), null_matrix (a matrix or a row of one is null), ragged
    (non-null rows differ in length). A narrow projection: no shuffle.
    """
    return _assess(docs)


def validate_keeping_documents(docs: DataFrame) -> DataFrame:
    """``validate`` plus the three matrices, for jobs that route documents to clean and quarantine tables."""
    return _assess(docs, keep=MATRICES)


def version_key(docs: DataFrame) -> Column:
    """An identity for the three matrices of a document, used to count distinct extractions.

    Shapes (row lengths) are kept exactly, and the values and the places of nulls enter through hashes, so equal documents always share a key and NaN equals NaN.
    """
    shape = F.struct(*[F.transform(F.col(c), lambda r: F.size(r)).alias(c) for c in MATRICES])
    return F.struct(
        shape.alias("shape"),
        F.xxhash64(*[F.col(c) for c in MATRICES]).alias("h1"),
        F.hash(*[F.col(c) for c in MATRICES]).alias("h2"),
        F.xxhash64(*[F.transform(F.col(c), lambda r: F.transform(r, lambda x: x.isNull())) for c in MATRICES]).alias("h3"),
    )


def dedup(docs: DataFrame) -> DataFrame:
    """One document per file (the smallest ``_id``), with document and distinct-version counts."""
    keyed = docs.select("_id", "file", version_key(docs).alias("vk"))
    per_file = keyed.groupBy("file").agg(
        F.min("_id").alias("_id"),
        F.count(F.lit(1)).alias("n_docs"),
        F.count_distinct("vk").alias("n_versions"),
    )
    matrices = docs.select("_id", *MATRICES)
    return per_file.join(matrices, "_id", "inner").select("file", "_id", "n_docs", "n_versions", *MATRICES)


def mean_vectors(docs: DataFrame) -> DataFrame:
    """Track vector of every document with no null matrix: ``_id, file, n_values, mean, vector``.

    The mean covers every non-null element of the centroid, MFCC and ZCR matrices (0.0 when there
    are none); a NaN element makes it NaN. ``vector`` is the one-element array ``[mean]``.
    """
    kept = docs.where(F.col("spectral_centroid").isNotNull() & F.col("mfcc").isNotNull() & F.col("zero_crossing_rate").isNotNull())
    mean, n = arrays.leaf_mean("spectral_centroid", "mfcc", "zero_crossing_rate")
    out = kept.select("_id", "file", n.alias("n_values"), mean.alias("mean"))
    return out.withColumn("vector", F.array("mean"))


def corpus_vectors(docs: DataFrame) -> DataFrame:
    """One vector per file: that of its smallest-``_id`` document with no null matrix; NaN vectors dropped.

    Returns ``file, _id, vector``.
    """
    vecs = mean_vectors(docs)
    first = vecs.groupBy("file").agg(F.min_by(F.struct("_id", "vector"), F.col("_id")).alias("d"))
    out = first.select("file", F.col("d._id").alias("_id"), F.col("d.vector").alias("vector"))
    return out.where(~arrays.has_nan("vector"))


def newest_vectors(docs: DataFrame) -> DataFrame:
    """One vector per file: that of its largest-``_id`` document whose matrices and vector are usable."""
    vecs = mean_vectors(docs).where(~arrays.has_nan("vector"))
    last = vecs.groupBy("file").agg(F.max_by(F.struct("_id", "vector"), F.col("_id")).alias("d"))
    return last.select("file", "d._id", "d.vector")


def coefficient_profiles(docs: DataFrame) -> DataFrame:
    """22-value profile per file from its smallest-``_id`` valid document.

    ``profile[i]`` is the mean over frames of MFCC row i (i < 20), then of the centroid row and of the
    ZCR row. The profile is computed per document before the per-file reduction, so only 22 doubles
    per document are shuffled. Returns ``file, _id, n_frames, profile``.
    """
    rows = F.concat(F.col("mfcc"), F.col("spectral_centroid"), F.col("zero_crossing_rate"))
    profile = F.transform(rows, lambda r: arrays.array_mean(r))
    assessed = _assess(docs.withColumn("profile", profile), keep=("profile",)).where("valid")
    first = assessed.groupBy("file").agg(F.min_by(F.struct("_id", "n_frames", "profile"), F.col("_id")).alias("d"))
    return first.select("file", "d._id", "d.n_frames", "d.profile")
