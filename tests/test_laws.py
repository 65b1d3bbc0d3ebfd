"""Laws that tie jobs together, checked on the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from sonicframe.plans import activity, catalog, lsh, recommend
from sonicframe.sources import tables


def test_catalog_and_leftovers_cover_candidates(spark, sf001):
    shown = {r["relative_path"] for r in catalog.track_catalog(spark, sf001).collect()}
    left = {r["relative_path"] for r in catalog.audio_files_without_metadata(spark, sf001).collect()}
    cands = {r["relative_path"] for r in catalog.audio_file_listing(spark, sf001).collect()}
    assert not shown & left and shown | left == cands
    ids = {r["track_id"] for r in catalog.track_catalog(spark, sf001).collect()}
    missing = {r["track_id"] for r in catalog.metadata_without_audio(spark, sf001).collect()}
    all_ids = {r["track_id"] for r in tables.read_table(spark, sf001, "raw_tracks").select("track_id").distinct().collect()}
    assert not ids & missing and ids | missing == all_ids


def test_coverage_flags_agree(spark, sf001):
    rows = catalog.feature_coverage(spark, sf001).collect()
    assert all(r["has_features"] == (r["n_docs"] > 0) for r in rows)
    assert all(r["has_features"] or not r["has_valid_features"] for r in rows)


def test_index_scaling_and_neighbour_laws(spark, sf001):
    idx = recommend.serving_index(spark, sf001)
    scaled = [r["scaled"][0] for r in idx.vectors.collect()]
    assert min(scaled) == 0.0 and max(scaled) == 1.0
    nbrs = recommend.knn_all_tracks(spark, sf001).collect()
    n = len(scaled)
    per = {}
    for r in nbrs:
        per.setdefault(r["file"], []).append(r)
    assert all(len(v) == min(5, n) for v in per.values())
    dist = {(r["file"], r["neighbor"]): r["distance"] for r in nbrs}
    assert all(abs(d - dist[(b, a)]) < 1e-12 for (a, b), d in dist.items() if (b, a) in dist)


def test_lsh_rank_one_is_self_and_buckets_bound_distance(spark, sf001, tmp_store):
    rows = lsh.lsh_candidate_knn(spark, sf001, location=tmp_store).collect()
    assert all(r["distance"] == 0.0 for r in rows if r["rank"] == 1)
    idx, proj, bl, buckets = lsh.load_hash_index(spark, tmp_store)
    vec = {r["file"]: r["scaled"][0] for r in idx.vectors.collect()}
    bk = {(r["file"], r["hash_table"]): r["bucket"] for r in buckets.collect()}
    files = sorted(vec)
    for a in files[:10]:
        for b in files:
            d = abs(vec[a] - vec[b])
            for j, _ in proj:
                assert abs(bk[(a, j)] - bk[(b, j)]) <= int(d // bl) + 1


def test_taste_values_and_played_exclusion(spark, sf001):
    taste = activity.user_taste_vectors(spark, sf001).collect()
    assert all(0.0 <= x <= 1.0 for r in taste for x in r["taste"])
    recs = activity.activity_recommendations(spark, sf001, 5)
    clean = activity.clean_event_table(spark, sf001)
    played = clean.where(F.col("event_type").isin("play", "complete")).select("user_id", "track_id").distinct()
    assert recs.join(played, ["user_id", "track_id"], "inner").count() == 0


def test_als_recommendation_laws(spark, sf001, tmp_store):
    recs = activity.als_recommend(spark, sf001, out=tmp_store).collect()
    inter = activity.events.interactions(activity.clean_event_table(spark, sf001))
    played = {(r["user_id"], r["track_id"]) for r in inter.where("plays > 0").collect()}
    observed = {t for _, t in played}
    per_user = {}
    for r in recs:
        assert (r["user_id"], r["track_id"]) not in played
        per_user.setdefault(r["user_id"], []).append(r)
    users = {u for u, _ in played}
    assert set(per_user) == users
    for u, rows in per_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        unplayed = len(observed - {t for uu, t in played if uu == u})
        assert len(rows) == min(10, unplayed)


def test_evaluation_values_lie_in_unit_interval(spark, sf001):
    recs = spark.createDataFrame([(1, 1, 2), (2, 1, 91)], "user_id bigint, rank int, track_id bigint")
    for r in activity.recommendation_evaluation(spark, sf001, recs).collect():
        assert all(0.0 <= r[c] <= 1.0 for c in ("precision", "recall", "ndcg"))


def test_reloaded_indexes_give_the_same_answers(spark, sf001, tmp_store):
    import os

    loc = os.path.join(tmp_store, "idx")
    built = sorted(map(tuple, recommend.recommendation_index_build(spark, sf001, loc).collect()))
    reloaded = sorted(map(tuple, recommend.serving_index(spark, sf001, loc).vectors.collect()))
    assert built == reloaded
    first = sorted(map(tuple, recommend.song_recommendation_exact(spark, sf001, location=loc).collect()))
    again = sorted(map(tuple, recommend.song_recommendation_exact(spark, sf001, location=loc).collect()))
    assert first == again
    hloc = os.path.join(tmp_store, "hash")
    buckets = sorted(map(tuple, lsh.lsh_bucket_hashes(spark, sf001, hloc).collect()))
    assert sorted(map(tuple, lsh.load_hash_index(spark, hloc)[3].collect())) == buckets
