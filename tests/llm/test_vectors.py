"""Search and clustering of vectors against brute force, on built rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from sonicframe.llm import bit_sliced_search, pivot_clusters
from sonicframe.session import ship_package

SCHEMA = "vec_id bigint, embedding array<float>, id string, block string, rank int, cluster int, distance double"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    out = [(int(i), rng.normal(0, 0.2, 64).astype(np.float32).tolist()) for i in rng.permutation(900)[:300]]
    same = [0.25, -0.5] * 32
    out += [(1000 + i, same) for i in range(45)]  # more ties than a query may return
    out += [(2000, None), (2001, [math.nan] + same[1:]), (2002, [math.inf] + same[1:]), (2003, [None] + same[1:])]
    out += [(2020, [0.0] * 64), (2040, [-3.75] * 64), (None, same)]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    ship_package(spark)
    return spark.createDataFrame([(i, v, "x", "b", 7, 7, 0.5) for i, v in rows], SCHEMA).repartition(3).cache()


def _usable(rows):
    return [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]


@pytest.mark.parametrize("block_rows, chunk", [(32_768, 256), (70, 4)], ids=["one block", "many blocks"])
def test_search_matches_brute_force(vectors, rows, monkeypatch, block_rows, chunk):
    monkeypatch.setattr(bit_sliced_search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(bit_sliced_search, "CHUNK_QUERIES", chunk)
    index = bit_sliced_search.build_index(vectors).cache()
    found = bit_sliced_search.search(index, vectors.where("vec_id % 20 = 0"), k=20)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in _usable(rows) if i is not None}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked[:20])]
    assert found.columns == ["query_id", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_search_with_few_rows(spark, vectors):
    empty = vectors.limit(0)
    index = bit_sliced_search.build_index(vectors.where("vec_id in (2020, 2040, 1000)"))
    assert bit_sliced_search.search(index, empty).count() == 0
    assert bit_sliced_search.search(bit_sliced_search.build_index(empty), vectors).count() == 0
    assert [r["rank"] for r in bit_sliced_search.search(index, vectors.where("vec_id = 2020")).collect()] == [1, 2]
    short = spark.createDataFrame([(1, [1.0]), (2, [2.0, 5.0]), (3, [])], "vec_id bigint, embedding array<double>")
    found = bit_sliced_search.search(bit_sliced_search.build_index(short, scale=1), short, scale=1).collect()
    assert {(r["query_id"], r["id"]): r["score"] for r in found} == {(1, 2): 2, (1, 3): 0, (2, 1): 2, (2, 3): 0, (3, 1): 0, (3, 2): 0}


def test_clusters_match_brute_force(vectors, rows):
    kept = [(i, np.array([math.floor(1024 * x) for x in v])) for i, v in _usable(rows)]
    order = sorted((i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest(), n) for n, (i, _) in enumerate(kept))
    points = np.array([v for _, v in kept])
    centroids = points[[n for *_, n in order[:8]]]
    for _ in range(10):
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[nearest == j].sum(axis=0) // max(1, (nearest == j).sum()) if (nearest == j).any() else c for j, c in enumerate(centroids)])
    gaps = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest, distance = gaps.argmin(axis=1), gaps.min(axis=1)
    want = [
        (i, j, d, distance[nearest == j].sum(), distance.sum(), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
        for (i, _), j, d in zip(kept, nearest, distance)
    ]
    found = pivot_clusters.cluster_vectors(vectors).drop("centroid").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, *map(int, rest[:4]), rest[4])) for i, *rest in want)


def test_few_or_equal_vectors_make_fewer_clusters(vectors):
    assert pivot_clusters.cluster_vectors(vectors.limit(0)).count() == 0
    assert {r["cluster"] for r in pivot_clusters.cluster_vectors(vectors.where("vec_id between 1000 and 1044")).collect()} == {0}
    assert pivot_clusters.cluster_vectors(vectors.where("vec_id in (1000, 2020)")).select("cluster").distinct().count() == 2


def test_bounds_never_exceed_distances_and_spare_comparisons():
    rng = np.random.default_rng(2)
    groups = rng.integers(-9000, 9000, (8, 64))
    points = groups[rng.integers(0, 8, 4000)] + rng.integers(-400, 400, (4000, 64))
    pivots = points[:8]
    to_pivots = pivot_clusters.squared(points, pivots)
    assert (pivot_clusters.lower_bounds(to_pivots, groups, pivots) <= np.sqrt(pivot_clusters.squared(points, groups).astype(float))).all()
    nearest, distance, compared = pivot_clusters.assign(points, to_pivots, groups, pivots)
    exact = pivot_clusters.squared(points, groups)
    assert (nearest == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 0.7 * exact.size
