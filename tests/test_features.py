"""Feature-document operators: validation, means, profiles, dedup and the scaled index."""

from __future__ import annotations

import math

from sonicframe.functions import arrays
from sonicframe.operators import features, index, scaling
from pyspark.sql import functions as F

DOCS = ("_id string, file string, mfcc array<array<double>>, spectral_centroid array<array<double>>, "
        "zero_crossing_rate array<array<double>>")
GOOD_MFCC = [[0.5, 0.5]] * 20


def _docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_mean_vector_mixed_shapes(spark):
    df = _docs(spark, [("1", "a.mp3", [[3.0, 4.0], [5.0, 6.0]], [[1.0, 2.0]], [[7.0, 8.0]]),
                       ("2", "b.mp3", [[]], [[]], [[]]),
                       ("3", "c.mp3", None, [[1.0]], [[1.0]]),
                       ("4", "d.mp3", [[float("nan")]], [[0.1]], [[0.1]]),
                       ("5", "e.mp3", [[1.0, None], None], [[3.0]], [[5.0]])])
    got = {r["_id"]: (r["n_values"], r["mean"]) for r in features.mean_vectors(df).collect()}
    assert got["1"] == (8, 4.5)
    assert got["2"] == (0, 0.0)
    assert "3" not in got
    assert math.isnan(got["4"][1])
    assert got["5"] == (3, 3.0)


def test_validation_reasons(spark):
    ok = ("1", "a.mp3", GOOD_MFCC, [[0.0, 1.0]], [[0.2, 0.3]])
    rows = [ok,
            ("2", "b.mp3", GOOD_MFCC[:13], [[0.0, 1.0]], [[0.2, 0.3]]),
            ("3", "c.mp3", None, [[0.0, 1.0]], [[0.2, 0.3]]),
            ("4", "d.mp3", GOOD_MFCC, [[0.0, 1.0]], [[0.2]]),
            ("5", "e.mp3", GOOD_MFCC, [[float("nan"), 1.0]], [[0.2, 0.3]]),
            ("6", "f.mp3", [[]] * 20, [[]], [[]]),
            ("7", "g.mp3", GOOD_MFCC, [[0.0, 1.5]], [[0.2, None]])]
    got = {r["_id"]: (r["valid"], r["n_frames"], r["reasons"]) for r in features.validate(_docs(spark, rows)).collect()}
    assert got["1"] == (True, 2, [])
    assert got["2"] == (False, 2, ["bad_row_count"])
    assert got["3"] == (False, 2, ["null_matrix"])
    assert got["4"] == (False, None, ["ragged"])
    assert got["5"] == (False, 2, ["bad_value"])
    assert got["6"] == (False, 0, ["empty"])
    assert got["7"] == (False, 2, ["bad_value"])


def test_dedup_versions_and_kept_document(spark):
    a = ("1", "a.mp3", GOOD_MFCC, [[0.0, 1.0]], [[0.2, float("nan")]])
    a_copy = ("2", "a.mp3", GOOD_MFCC, [[0.0, 1.0]], [[0.2, float("nan")]])
    a_other = ("0", "a.mp3", GOOD_MFCC, [[1.0, 0.0]], [[0.2, 0.3]])
    b_null = ("3", "b.mp3", None, [[0.0]], [[0.0]])
    b_empty = ("4", "b.mp3", [], [[0.0]], [[0.0]])
    rows = features.dedup(_docs(spark, [a, a_copy, a_other, b_null, b_empty])).collect()
    got = {r["file"]: (r["_id"], r["n_docs"], r["n_versions"]) for r in rows}
    assert got == {"a.mp3": ("0", 3, 2), "b.mp3": ("3", 2, 2)}


def test_profiles_use_first_valid_document(spark):
    bad = ("0", "a.mp3", None, [[0.0, 1.0]], [[0.2, 0.3]])
    good = ("1", "a.mp3", [[float(i) / 20, float(i) / 20] for i in range(20)], [[0.0, 1.0]], [[0.2, 0.4]])
    later = ("2", "a.mp3", GOOD_MFCC, [[0.0, 1.0]], [[0.2, 0.4]])
    rows = features.coefficient_profiles(_docs(spark, [bad, good, later])).collect()
    assert len(rows) == 1 and rows[0]["_id"] == "1" and rows[0]["n_frames"] == 2
    prof = rows[0]["profile"]
    assert len(prof) == 22 and prof[3] == 0.15 and prof[20] == 0.5 and abs(prof[21] - 0.3) < 1e-12


def test_minmax_scale_rules(spark):
    df = spark.createDataFrame([([3.0],), ([3.0],)], "vector array<double>")
    bounds = scaling.fit_minmax(df)
    assert [r["scaled"] for r in scaling.apply_minmax(df, bounds).collect()] == [[0.5], [0.5]]
    fit = spark.createDataFrame([([1.0],), ([3.0],)], "vector array<double>")
    lo, hi = scaling.minmax_bounds(scaling.fit_minmax(fit))
    q = spark.createDataFrame([([5.0],), ([float("nan")],)], "vector array<double>")
    got = [r["s"] for r in q.select(scaling.minmax_scale("vector", lo, hi).alias("s")).collect()]
    assert got[0] == [2.0] and math.isnan(got[1][0])


def test_row_minmax(spark):
    df = spark.createDataFrame([([[1.0, 2.0, 3.0], [5.0, 5.0, 5.0]],)], "m array<array<double>>")
    assert df.select(arrays.minmax_rows("m").alias("s")).first()["s"] == [[0.0, 0.5, 1.0], [0.0, 0.0, 0.0]]


def test_index_and_lookup_fallback(spark):
    rows = [("2", "b.mp3", [[0.2]], [[0.2]], [[0.2]]), ("1", "a.mp3", [[0.4]], [[0.4]], [[0.4]]),
            ("3", "c.mp3", [[0.6]], [[0.6]], [[0.6]]), ("0", "b.mp3", [[0.0]], [[0.0]], [[0.0]])]
    idx = index.build(_docs(spark, rows))
    got = {r["file"]: (r["_id"], r["scaled"]) for r in idx.vectors.collect()}
    assert got["b.mp3"] == ("0", [0.0]) and got["c.mp3"][1] == [1.0]
    names = spark.createDataFrame([("c.mp3",), ("zzz.mp3",), (None,), ("c.mp3",)], "name string")
    found = {r["name"]: (r["file"], r["is_fallback"]) for r in index.lookup(idx.vectors, names).collect()}
    assert found == {"c.mp3": ("c.mp3", False), "zzz.mp3": ("a.mp3", True)}


def test_sample_is_partition_independent(spark):
    df = spark.range(200).select(F.format_string("%06d.mp3", "id").alias("file"))
    a = [tuple(r) for r in index.sample_queries(df.repartition(7), 11, 5).collect()]
    b = [tuple(r) for r in index.sample_queries(df.coalesce(1), 11, 5).collect()]
    assert a == b and [r[1] for r in a] == [1, 2, 3, 4, 5]
    assert index.sample_queries(df, 3, 500).count() == 200


def test_serving_index_is_reused_until_the_store_changes(spark, sf001, tmp_store):
    import os
    import shutil

    from sonicframe.plans import recommend

    folder = os.path.join(tmp_store, "tables")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf001, "feature_docs.parquet"), os.path.join(folder, "feature_docs.parquet"))
    first = recommend.serving_index(spark, folder)
    again = recommend.serving_index(spark, folder)
    assert first.vectors.inputFiles() == again.vectors.inputFiles()
    os.utime(os.path.join(folder, "feature_docs.parquet"), (1, 1))
    changed = recommend.serving_index(spark, folder)
    assert changed.vectors.inputFiles() != first.vectors.inputFiles()
    assert sorted(map(tuple, changed.vectors.collect())) == sorted(map(tuple, first.vectors.collect()))


def test_pca_components_laws(spark, sf001, tmp_store):
    import os

    import numpy as np

    from sonicframe.plans import recommend

    pcs = recommend.feature_pca(spark, sf001, 3, out=tmp_store).collect()
    comps = spark.read.parquet(os.path.join(tmp_store, "components")).orderBy("component").collect()
    x = np.array([r["pc"] for r in pcs])
    var = x.var(axis=0, ddof=1)
    assert np.allclose(var, [c["variance"] for c in comps], rtol=1e-6)
    assert list(var) == sorted(var, reverse=True)
    corr = np.corrcoef(x.T)
    assert np.allclose(corr - np.diag(np.diag(corr)), 0, atol=1e-6)
    for c in comps:
        u = np.array(c["u"])
        assert abs(np.linalg.norm(u) - 1) < 1e-9 and u[np.argmax(np.abs(u))] > 0
    assert sum(c["explained_ratio"] for c in comps) <= 1 + 1e-9


def test_null_positions_make_different_versions(spark):
    rows = [([[None, 0.5]],), ([[0.5, None]],), ([[0.5, None]],)]
    docs = spark.createDataFrame(rows, "mfcc array<array<double>>")
    docs = docs.selectExpr("mfcc", "mfcc AS spectral_centroid", "mfcc AS zero_crossing_rate")
    assert docs.select(features.version_key(docs).alias("k")).distinct().count() == 2
