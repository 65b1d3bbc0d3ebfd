"""Array and vector expressions built from Spark's higher-order functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_null_rows(matrix) -> Column:
    """The non-null rows of a matrix; an empty array for a null matrix."""
    m = _col(matrix)
    return F.coalesce(F.filter(m, lambda r: r.isNotNull()), F.array().cast("array<array<double>>"))


def array_sum(arr) -> Column:
    return F.aggregate(_col(arr), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def array_mean(arr) -> Column:
    """Mean of a double array; null for an empty or null array."""
    a = _col(arr)
    return F.when(F.size(a) > 0, array_sum(a) / F.size(a))


def leaf_mean(*matrices) -> tuple[Column, Column]:
    """Mean and count of every non-null element of the non-null rows of ``matrices`` (0.0 when none)."""
    rows = F.concat(*[non_null_rows(m) for m in matrices])
    elems = F.filter(F.flatten(rows), lambda x: x.isNotNull())
    n = F.size(elems)
    mean = F.when(n > 0, array_sum(elems) / n).otherwise(F.lit(0.0))
    return mean, n.cast("bigint")


def squared_distance(a, b) -> Column:
    """Squared Euclidean distance between two equal-length double arrays."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def euclidean(a, b) -> Column:
    return F.sqrt(squared_distance(a, b))


def has_nan(arr) -> Column:
    return F.exists(_col(arr), lambda x: F.isnan(x))


def minmax_rows(matrix) -> Column:
    """Scale every row of a matrix to [0, 1] over its own elements; a constant row becomes all 0.

    The row bounds are bound once per row by an outer ``transform`` into a struct, so the inner
    per-element lambda reads them from a lambda variable instead of recomputing them.
    """
    bound = F.transform(
        _col(matrix), lambda r: F.struct(r.alias("r"), F.array_min(r).alias("lo"), F.array_max(r).alias("hi"))
    )
    return F.transform(
        bound,
        lambda s: F.transform(
            s["r"],
            lambda x: F.when(s["hi"] > s["lo"], (x - s["lo"]) / (s["hi"] - s["lo"])).otherwise(F.lit(0.0)),
        ),
    )
