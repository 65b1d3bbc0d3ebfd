"""Exact neighbour search against brute force, including ties, a hot duplicate value and groups."""

from __future__ import annotations

import math
import random

import pytest

from sonicframe.operators import lsh, neighbors, sorted_neighbors
from sonicframe.plans import activity


def brute(queries, corpus, k, exclude_self=False):
    out = {}
    for qk, qv in queries:
        cands = []
        for ck, cv in corpus:
            if exclude_self and ck == qk:
                continue
            d = math.sqrt(sum((a - b) ** 2 for a, b in zip(qv, cv)))
            cands.append((round(d, 9), ck, d))
        cands.sort(key=lambda c: (c[0], c[1]))
        out[qk] = [(c[1], c[2]) for c in cands[:k]]
    return out


def run(spark, queries, corpus, k, **kw):
    q = spark.createDataFrame(queries, "file string, vector array<double>")
    c = spark.createDataFrame(corpus, "file string, vector array<double>")
    rows = neighbors.exact_knn(q, c, k, **kw).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["file"], r["rank"])):
        got.setdefault(r["file"], []).append((r["neighbor"], r["distance"]))
    return got


def same(got, want):
    assert set(got) == set(want)
    for key in want:
        assert [n for n, _ in got[key]] == [n for n, _ in want[key]], key
        assert all(abs(a - b) < 1e-12 for (_, a), (_, b) in zip(got[key], want[key]))


@pytest.mark.parametrize("dim", [1, 3])
def test_matches_brute_force_with_ties_and_hot_value(spark, dim):
    rng = random.Random(5)
    corpus = []
    for i in range(300):
        if i % 3 == 0:
            v = [0.25] * dim
        elif i % 7 == 0:
            v = [round(rng.random(), 2) for _ in range(dim)]
        else:
            v = [rng.random() ** 3 for _ in range(dim)]
        corpus.append((f"{i:06d}.mp3", v))
    corpus.append(("far.mp3", [40.0] * dim))
    same(run(spark, corpus, corpus, 5), brute(corpus, corpus, 5))
    same(run(spark, corpus, corpus, 5, exclude_self=True), brute(corpus, corpus, 5, exclude_self=True))


@pytest.mark.parametrize("exclude_self", [False, True])
@pytest.mark.parametrize("block", [4096, 7])
def test_sorted_search_matches_brute_force(spark, monkeypatch, exclude_self, block):
    """A value held by a third of the rows, gaps, and values so close that their distances round alike."""
    monkeypatch.setattr(sorted_neighbors, "BLOCK", block)
    rng = random.Random(9)
    values = [0.5] * 50 + [rng.random() for _ in range(60)] + [0.7 + i * 1e-12 for i in range(20)] + [3.0, -40.0, 0.5 + 1e-11]
    names = rng.sample(range(1000), len(values))
    corpus = [(f"t{n:03d}", [x]) for n, x in zip(names, values)]
    table = spark.createDataFrame(corpus, "file string, scaled array<double>")
    got = {}
    for r in sorted(sorted_neighbors.nearest_in_order(table, 4, exclude_self).collect(), key=lambda r: (r["file"], r["rank"])):
        got.setdefault(r["file"], []).append((r["neighbor"], r["distance"]))
    same(got, brute(corpus, corpus, 4, exclude_self))
    assert sorted_neighbors.nearest_in_order(table.limit(0), 4).count() == 0


def test_nearest_free_rows_match_brute_force(spark, monkeypatch):
    """Users who played most files look up a few only; shared values and ties by rounding are answered exactly."""
    rng = random.Random(5)
    values = [0.5] * 30 + [rng.random() for _ in range(60)] + [0.7 + i * 1e-12 for i in range(20)]
    files = [(f"{n:06d}.mp3", [x]) for n, x in zip(rng.sample(range(1000), len(values)), values)] + [("intro.mp3", [0.71])]
    tastes = [(u, [rng.choice([0.5, 0.7, -0.1, 1.2, rng.random()])]) for u in range(60)]
    played = [(u, int(f[:6])) for u, _ in tastes for f, _ in files[:-1] if rng.random() < u / 60] + [(3, 5000)]
    had, want = set(played), {}
    for u, (t,) in tastes:
        free = [(round(abs(x - t), 9), f) for f, (x,) in files if f == "intro.mp3" or (u, int(f[:6])) not in had]
        want |= {(u, i + 1): f for i, (_, f) in enumerate(sorted(free)[:4])}
    asked = []
    general = activity.nearest_unplayed
    monkeypatch.setattr(activity, "nearest_unplayed", lambda taste, *rest: asked.append(taste.count()) or general(taste, *rest))
    got = activity.recommend_from_taste(
        spark.createDataFrame(tastes, "user_id bigint, taste array<double>"), spark.createDataFrame(played, "user_id bigint, track_id bigint"),
        spark.createDataFrame(files, "file string, scaled array<double>"), 4,
    ).collect()
    assert {(r["user_id"], r["rank"]): r["file"] for r in got} == want and len(got) == len(want)
    assert sum(asked) < len(tastes) / 2


def test_k_larger_than_corpus_and_equal_distances(spark):
    corpus = [("b", [1.0]), ("a", [1.0]), ("c", [3.0]), ("d", [-1.0])]
    got = run(spark, corpus, corpus, 10)
    assert [n for n, _ in got["c"]] == ["c", "a", "b", "d"]
    assert [n for n, _ in got["b"]] == ["a", "b", "c", "d"]


def test_groups_restrict_neighbours(spark):
    rows = [("a", [0.0], 1), ("b", [0.1], 2), ("c", [0.2], 1), ("d", [5.0], 1)]
    df = spark.createDataFrame(rows, "file string, vector array<double>, g int")
    got = neighbors.exact_knn(df, df, 2, group_cols=["g"]).collect()
    pairs = sorted((r["file"], r["g"], r["rank"], r["neighbor"]) for r in got)
    assert pairs == [("a", 1, 1, "a"), ("a", 1, 2, "c"), ("b", 2, 1, "b"), ("c", 1, 1, "c"), ("c", 1, 2, "a"),
                     ("d", 1, 1, "d"), ("d", 1, 2, "c")]


def test_nearest_to_vector(spark):
    df = spark.createDataFrame([("a", [0.0]), ("b", [0.5]), ("c", [0.5]), ("d", [2.0])], "file string, scaled array<double>")
    got = [(r["rank"], r["file"]) for r in neighbors.nearest_to_vector(df, [0.5], 3).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "a")]


def test_lsh_candidates_match_brute_force(spark):
    rng = random.Random(3)
    vecs = [(f"f{i:03d}", [rng.random(), rng.random()]) for i in range(120)] + [("dup", [0.5, 0.5]), ("dup2", [0.5, 0.5])]
    df = spark.createDataFrame(vecs, "file string, scaled array<double>")
    proj = lsh.collect_projections(lsh.draw_projections(spark, 2, 4, 9))
    bl = 0.2
    buckets = {(r["file"], r["hash_table"]): r["bucket"] for r in lsh.hash_vectors(df, proj, bl).collect()}
    for (f, j), b in list(buckets.items())[:20]:
        v = dict(vecs)[f]
        assert b == math.floor(sum(x * u for x, u in zip(v, proj[j][1])) / bl)
    cand = {f: {g for g, _ in vecs if any(buckets[(f, j)] == buckets[(g, j)] for j in range(4))} for f, _ in vecs}
    counts = {r["file"]: r["candidates"] for r in lsh.candidate_counts(df, proj, bl).collect()}
    assert counts == {f: len(c) for f, c in cand.items()}
    bdf = spark.createDataFrame([(f, j, b) for (f, j), b in buckets.items()], "file string, hash_table int, bucket bigint")
    got = {}
    for r in lsh.candidate_knn(df, bdf, 5).collect():
        got.setdefault(r["file"], []).append((r["rank"], r["neighbor"]))
    vec = dict(vecs)
    for f in vec:
        want = brute([(f, vec[f])], [(g, vec[g]) for g in sorted(cand[f])], 5)[f]
        assert [n for _, n in sorted(got[f])] == [n for n, _ in want]


def test_lsh_requests_rank_only_bucket_sharing_files(spark, sf001, tmp_store):
    from sonicframe.plans import lsh as lsh_plans
    from sonicframe.plans import recommend

    reqs = spark.createDataFrame([("000/000002.mp3",), ("x/000075.wav",), ("nope.mp3",)], "audio_path string")
    got = recommend.recommend(spark, sf001, reqs, 5, method="lsh", location=tmp_store).collect()
    idx, _, _, buckets = lsh_plans.load_hash_index(spark, tmp_store)
    vec = {r["file"]: r["scaled"] for r in idx.vectors.collect()}
    bk = {}
    for r in buckets.collect():
        bk.setdefault(r["file"], set()).add((r["hash_table"], r["bucket"]))
    for q in {r["query_file"] for r in got}:
        cands = [(f, v) for f, v in vec.items() if bk[f] & bk[q]]
        want = [n for n, _ in brute([(q, vec[q])], cands, 5)[q]]
        have = [r["file"] for r in sorted((r for r in got if r["query_file"] == q), key=lambda r: r["rank"])]
        ranks = [r["rank"] for r in sorted((r for r in got if r["query_file"] == q), key=lambda r: r["rank"])]
        assert have == [want[i - 1] for i in ranks]


def test_per_query_k_matches_brute_force(spark):
    rng = random.Random(11)
    corpus = [(f"{i:04d}", [rng.random()]) for i in range(200)] + [(f"dup{i}", [0.5]) for i in range(30)]
    asks = {f"{i:04d}": (5 if i % 9 else 60) for i in range(0, 200, 7)}
    queries = [(f, v, asks[f]) for f, v in corpus if f in asks]
    q = spark.createDataFrame(queries, "file string, vector array<double>, want int")
    c = spark.createDataFrame(corpus, "file string, vector array<double>")
    rows = neighbors.exact_knn(q, c, 5, query_k="want", max_k=60).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["file"], r["rank"])):
        got.setdefault(r["file"], []).append((r["neighbor"], r["distance"]))
    for f, v, want in queries:
        expected = brute([(f, v)], corpus, want)[f]
        assert [n for n, _ in got[f]] == [n for n, _ in expected]


def test_hot_buckets_are_salted_without_changing_answers(spark):
    rng = random.Random(4)
    corpus = [(f"c{i:04d}", [0.5 + rng.random() * 1e-4]) for i in range(150)]
    corpus += [(f"s{i:04d}", [rng.random() * 10]) for i in range(40)]
    df = spark.createDataFrame(corpus, "file string, vector array<double>")
    rows = neighbors.exact_knn(df, df, 5, salt_rows=7).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["file"], r["rank"])):
        got.setdefault(r["file"], []).append((r["neighbor"], r["distance"]))
    same(got, brute(corpus, corpus, 5))
