"""Event cleaning, feedback aggregates, genre roots and offline evaluation on built rows."""

from __future__ import annotations

import datetime as dt
import math

from sonicframe.operators import collaborative, evaluation, events, genres

EV = ("event_id bigint, ts timestamp, received_at timestamp, user_id bigint, session_id bigint, track_id bigint, "
      "event_type string, ms_played bigint, device string, country string")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def ev(i, user, track, kind, ms=1000, ts=T0, recv=None):
    return (i, ts, recv or ts + dt.timedelta(seconds=2), user, 1, track, kind, ms, "web", None)


def test_clean_events_rules(spark):
    # Listening events made up for the test, with re-deliveries, odd types and broken clocks.
    rows = [ev(1, 1, 2, "play"), ev(1, 1, 2, "play", recv=T0 + dt.timedelta(hours=3)),
            ev(2, 1, 2, " Complete ", ms=-1), ev(3, 1, None, "PLAY"), ev(4, 1, 2, "dance"),
            ev(5, 2, 99, "like", ms=None, ts=dt.datetime(1970, 1, 1)),
            ev(6, 2, 2, "skip", ts=T0 + dt.timedelta(days=3), recv=T0)]
    tracks = spark.createDataFrame([(2, "t", "a", "b")], "track_id bigint, track_title string, artist_name string, album_title string")
    clean = {r["event_id"]: r for r in events.clean_events(spark.createDataFrame(rows, EV), tracks).collect()}
    assert set(clean) == {1, 2, 3, 5, 6}
    assert clean[1]["received_at"] == T0 + dt.timedelta(seconds=2)
    assert clean[2]["event_type"] == "complete" and clean[2]["ms_played"] is None
    assert clean[3]["in_catalog"] is False and clean[5]["in_catalog"] is False and clean[1]["in_catalog"] is True
    assert clean[5]["clock_error"] and clean[6]["clock_error"] and not clean[1]["clock_error"]
    bad = events.quarantined_events(spark.createDataFrame(rows, EV)).collect()
    assert [r["event_id"] for r in bad] == [4]


def test_interactions_and_popularity(spark):
    rows = [ev(1, 1, 2, "play"), ev(2, 1, 2, "complete", ms=None), ev(3, 1, 2, "skip"), ev(4, 2, 2, "like"),
            ev(5, 2, 3, "play", ts=T0 + dt.timedelta(hours=1)), ev(6, 3, 3, "play"), ev(7, 3, None, "play")]
    tracks = spark.createDataFrame([(2, "t", "a", "b")], "track_id bigint, track_title string, artist_name string, album_title string")
    clean = events.clean_events(spark.createDataFrame(rows, EV), tracks)
    inter = {(r["user_id"], r["track_id"]): r for r in events.interactions(clean).collect()}
    assert (inter[(1, 2)]["plays"], inter[(1, 2)]["completes"], inter[(1, 2)]["skips"], inter[(1, 2)]["ms_played"]) == (2, 1, 1, 2000)
    assert sum(r["events"] for r in inter.values()) == 6
    pop = {r["track_id"]: r for r in events.popularity(clean, tracks).collect()}
    assert (pop[2]["plays"], pop[2]["listeners"], pop[2]["likes"], pop[2]["skip_rate"], pop[2]["rank"]) == (2, 1, 1, 1 / 3, 1)
    assert (pop[3]["plays"], pop[3]["listeners"], pop[3]["rank"], pop[3]["in_catalog"]) == (2, 2, 2, False)


def test_genre_roots_with_cycles_and_missing_parents(spark):
    rows = [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (10, 11), (11, 10), (12, 10), (20, 999), (21, 20), (30, 0)]
    g = spark.createDataFrame([(a, b, f"h{a}", f"t{a}", None) for a, b in rows],
                              "genre_id bigint, parent_id bigint, genre_handle string, genre_title string, genre_color string")
    got = {r["genre_id"]: (r["root_id"], r["depth"], r["path"]) for r in genres.resolve_roots(g).collect()}
    assert got[1] == (1, 0, [1]) and got[6] == (1, 5, [1, 2, 3, 4, 5, 6]) and got[30] == (30, 0, [30])
    for broken in (10, 11, 12, 20, 21):
        assert got[broken] == (None, None, None)


def test_track_genre_parsing(spark):
    tracks = spark.createDataFrame(
        [(1, '[{"genre_id": "2", "genre_title": "x"}, {"genre_id": "3"}]'), (1, '[{"genre_id": "2"}]'), (2, "[]"),
         (3, None), (4, "not json"), (5, '[{"genre_id": "abc"}]')], "track_id bigint, track_genres string")
    got = sorted(tuple(r) for r in genres.track_genre_ids(tracks).collect())
    assert got == [(1, 2), (1, 3)]


def test_evaluation_against_hand_computation(spark):
    s = "2026-05-18 00:00:00"
    before = dt.datetime(2026, 5, 1)
    after = dt.datetime(2026, 5, 20)
    clean_rows = [
        (1, before, before, 1, 1, 10, "play", 1, "d", None, False, True),
        (2, after, after, 1, 1, 10, "play", 1, "d", None, False, True),
        (3, after, after, 1, 1, 11, "play", 1, "d", None, False, True),
        (4, after, after, 1, 1, 12, "complete", 1, "d", None, False, True),
        (5, after, after, 2, 1, 13, "skip", 1, "d", None, False, True),
        (6, after, after, 3, 1, 14, "play", 1, "d", None, True, True),
    ]
    clean = spark.createDataFrame(clean_rows, EV + ", clock_error boolean, in_catalog boolean")
    rel = evaluation.relevant_tracks(clean, s)
    assert sorted(tuple(r) for r in rel.collect()) == [(1, 11), (1, 12)]
    recs = spark.createDataFrame([(1, 1, 12), (1, 2, 99), (1, 7, 11), (1, 9, 12), (2, 1, 13)],
                                 "user_id bigint, rank int, track_id bigint")
    out = {r["k"]: r for r in evaluation.evaluate(recs, rel).collect()}
    assert out[5]["users"] == 1 and out[5]["precision"] == 1 / 5 and out[5]["recall"] == 0.5
    assert abs(out[5]["ndcg"] - 1.0 / (1 + 1 / math.log2(3))) < 1e-12
    assert out[10]["precision"] == 2 / 10 and out[10]["recall"] == 1.0
    assert abs(out[10]["ndcg"] - (1 + 1 / math.log2(8)) / (1 + 1 / math.log2(3))) < 1e-12


def test_sessions_with_clock_errors_and_ties(spark):
    # Listening events made up for the test; all belong to session 1 of their user.
    broken = dt.datetime(1970, 1, 1)
    rows = [ev(1, 1, 2, "play"), ev(2, 1, 2, "complete"), ev(3, 1, None, "skip"), ev(4, 1, 3, "play", ts=broken),
            ev(5, 2, 2, "like", ts=broken)]
    tracks = spark.createDataFrame([(2,)], "track_id bigint")
    found = {r["user_id"]: r for r in events.sessions(events.clean_events(spark.createDataFrame(rows, EV), tracks)).collect()}
    one, two = found[1], found[2]
    assert (one["start_ts"], one["end_ts"], one["last_event_type"], one["last_track_id"]) == (T0, T0, "skip", None)
    assert (one["events"], one["plays"], one["tracks_played"], one["completes"], one["skips"]) == (4, 3, 2, 1, 1)
    assert one["share_completed"] == 1 / 3
    assert (two["start_ts"], two["last_event_type"], two["events"], two["share_completed"]) == (None, None, 1, None)


def test_collaborative_recommendations_keep_large_ids(spark):
    far = 2**40
    pairs = [(far + u, far + t, 1 + (u * t) % 3) for u in range(6) for t in range(8) if (u + t) % 3]
    obs = collaborative.observations(spark.createDataFrame(pairs, "user_id bigint, track_id bigint, plays bigint"))
    recs = collaborative.recommend_unplayed(collaborative.fit(obs, 2, iterations=2), obs, k=2).collect()
    played = {(u, t) for u, t, _ in pairs}
    assert {r["user_id"] for r in recs} == {far + u for u in range(6)}
    assert all(far <= r["track_id"] < far + 8 and (r["user_id"], r["track_id"]) not in played for r in recs)
