"""Session-aware recommendations and similar artists against brute force. All listening is made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

from sonicframe.operators import artists, events, next_tracks, overlap, session_scores

EVENTS = (
    "event_id bigint, ts timestamp, received_at timestamp, user_id bigint, session_id bigint, track_id bigint, event_type string, "
    "ms_played bigint, device string, country string"
)
DAY = dt.datetime(2026, 4, 1)


def _listening(spark, seed=4):
    """Sessions in which track 2 is nearly always heard, some with wrong clocks, skips only, or tracks missing."""
    rng = random.Random(seed)
    rows = []
    for session in range(60):
        user = session % 17
        start = DAY + dt.timedelta(hours=rng.randrange(400))
        broken = session % 11 == 0
        for i in range(rng.randrange(1, 9)):
            track = 2 if rng.random() < 0.4 else rng.choice([None, *range(3, 20)])
            ts = dt.datetime(1970, 1, 1) if broken else start + dt.timedelta(minutes=i)
            kind = "skip" if session % 13 == 0 else rng.choice(["play", "complete", "like"])
            rows.append((len(rows), ts, start + dt.timedelta(hours=1), user, session // 2, track, kind, 5, "x", None))
    rows += [r[:1] + r[1:] for r in rows[:20]]
    return rows, spark.createDataFrame(rows, EVENTS)


def test_next_tracks_match_brute_force(spark):
    rows, table = _listening(spark)
    clean = events.clean_events(table, spark.createDataFrame([(2,), (3,)], "track_id bigint"))
    heard, ends = defaultdict(set), {}
    for _, ts, _, user, session, track, kind, *_ in rows:
        if kind in ("play", "complete") and track is not None:
            heard[user, session].add(track)
        if ts.year > 2000:
            ends[user, session] = max(ends.get((user, session), ts), ts)
    n = Counter(t for own in heard.values() for t in own)
    both = Counter(p for own in heard.values() for p in itertools.permutations(own, 2))
    want = {}
    for user in {u for u, _ in heard}:
        mine = [(ends[key], key[1]) for key in heard if key[0] == user and key in ends]
        if not mine:
            continue
        session = max(mine)[1]
        played = set().union(*(own for (u, _), own in heard.items() if u == user))
        score = {c: sum(both[t, c] / math.sqrt(n[t] * n[c]) for t in heard[user, session]) for c in n.keys() - played}
        ranked = sorted((-round(s, 9), c) for c, s in score.items() if s)
        want |= {(user, session, r + 1): c for r, (_, c) in enumerate(ranked[:10])}
    found = next_tracks.recommend_next(clean).collect()
    assert {(r["user_id"], r["session_id"], r["rank"]): r["track_id"] for r in found} == want and len(want) == len(found) > 50


def test_similar_artists_merge_names_first(spark):
    rows, table = _listening(spark, 8)
    names = {1: "Ä Band", 2: " ä band ", 3: "Solo", 4: None, 5: "  ", 6: "SOLO", 7: "Other"}
    people = spark.createDataFrame([*names.items(), (1, "Ä Band")], "artist_id bigint, artist_name string")
    owners = [(t, a) for t in range(2, 20) for a in ({t % 9 + 1, 6} if t == 5 else {t % 9 + 1})]  # ids 8 and 9 have no row
    tracks = spark.createDataFrame([*owners, owners[0]], "track_id bigint, artist_id bigint")
    merged = artists.merge_artists(people, tracks)
    ids = {r["artist_id"]: r["merged_id"] for r in merged.collect()}
    assert ids == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 3, 7: 7, 8: 8, 9: 9}
    listeners = defaultdict(set)
    for _, _, _, user, _, track, kind, *_ in rows:
        for t, a in owners:
            if t == track and kind in ("play", "complete"):
                listeners[ids[a]].add(user)
    found = artists.similar_artists(events.unique_events(table), tracks, merged).collect()
    got = {(r["artist_id"], r["similar_id"]): (r["shared"], round(r["similarity"], 9)) for r in found}
    want = {(a, b): len(x & y) for (a, x), (b, y) in itertools.permutations(listeners.items(), 2) if x & y}
    assert got == {(a, b): (n, round(n / math.sqrt(len(listeners[a]) * len(listeners[b])), 9)) for (a, b), n in want.items()}
    assert {r["artist_name"] for r in found if r["artist_id"] == 1} == {"Ä Band"}


def test_nobody_listening(spark):
    _, table = _listening(spark)
    nothing = events.clean_events(table.limit(0), spark.createDataFrame([], "track_id bigint"))
    assert next_tracks.recommend_next(nothing).count() == 0


def test_pairs_are_dealt_to_as_many_tasks_as_they_need(spark, monkeypatch):
    """Twelve groups of ten items hold 540 pairs, so tasks of at most 30 pairs make 18 of them."""
    monkeypatch.setattr(overlap, "PAIRS_PER_TASK", 30)
    table = spark.createDataFrame([(g, i) for g in range(12) for i in range(10)], "g bigint, item bigint")
    found = overlap.similar_items(table, ["g"], "item")
    assert ", 18), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["shared"], round(r["similarity"], 9)) for r in found.collect()} == {(12, 1.0)} and found.count() == 90


def test_rows_for_session_scores_hold_no_null_lists(spark, monkeypatch):
    """Long runs of null lists make a batch for Python take time by the square of its rows."""
    similar = spark.createDataFrame([(1, 100, 0.5), (1, 101, 0.7)], "track_id bigint, next bigint, similarity double")
    dealt = []
    general = type(similar).mapInArrow
    monkeypatch.setattr(type(similar), "mapInArrow", lambda rows, *rest: dealt.append(rows) or general(rows, *rest))
    found = session_scores.session_scores(
        spark.createDataFrame([(7, 70, 1)], "user_id bigint, session_id bigint, track_id bigint"),
        spark.createDataFrame([(7, 0.0, 0.0)], "user_id bigint, reached double, least double"),
        similar, spark.createDataFrame([(7, 1)], "user_id bigint, next bigint"), 5, next_tracks.TIE,
    )
    assert {(r["track_id"], r["score"]) for r in found.collect()} == {(100, 0.5), (101, 0.7)}
    assert dealt[0].where("tracks is null").isEmpty()
