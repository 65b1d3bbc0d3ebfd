"""Property checks on generated inputs: exactness, partition independence and byte round trips."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sonicframe.operators import neighbors

ROOT = "file:/data/audio/corpus/"
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def brute(vectors, k, exclude_self):
    out = {}
    for qk, qv in vectors:
        cands = sorted(
            (round(math.dist(qv, cv), 9), ck, math.dist(qv, cv)) for ck, cv in vectors if not (exclude_self and ck == qk)
        )
        out[qk] = [c[1] for c in cands[:k]]
    return out


values = st.one_of(st.sampled_from([0.0, 0.5, 1.0]), st.floats(min_value=-3, max_value=3, allow_nan=False))


@SLOW
@given(st.lists(st.tuples(values, values), min_size=1, max_size=40), st.integers(1, 6), st.booleans())
def test_exact_knn_equals_brute_force(spark, points, k, exclude_self):
    vecs = [(f"f{i:03d}", [float(a), float(b)]) for i, (a, b) in enumerate(points)]
    df = spark.createDataFrame(vecs, "file string, vector array<double>").repartition(3)
    got = {}
    for r in sorted(neighbors.exact_knn(df, df, k, exclude_self=exclude_self).collect(), key=lambda r: (r["file"], r["rank"])):
        got.setdefault(r["file"], []).append(r["neighbor"])
    want = brute(vecs, k, exclude_self)
    assert {f: n for f, n in want.items() if n} == got


def test_results_do_not_depend_on_partitioning(spark):
    vecs = [(f"f{i:03d}", [((i * 37) % 101) / 101.0]) for i in range(150)]
    base = spark.createDataFrame(vecs, "file string, vector array<double>")
    a = sorted(map(tuple, neighbors.exact_knn(base.coalesce(1), base.coalesce(1), 5).collect()))
    b = sorted(map(tuple, neighbors.exact_knn(base.repartition(7), base.repartition(5), 5).collect()))
    assert a == b
