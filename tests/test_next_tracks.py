"""What to play next, compared with the scores of all tracks for all sessions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from sonicframe.operators import next_tracks
from sonicframe.operators.session_scores import session_scores


def test_best_tracks_of_sessions_and_few_others(spark):
    # Listening made up for the test: a few hits in most sessions, and user 0 has played nearly everything.
    rng = random.Random(3)
    heard = {(u, s, min(int(rng.paretovariate(0.5)), 200)) for u in range(60) for s in range(4) for _ in range(8)}
    heard |= {(0, s, t) for s in range(10, 29) for t in range(1, 191) if t % 19 == s - 10}
    sessions, size = defaultdict(set), Counter(t for _, _, t in heard)
    for u, s, t in heard:
        sessions[u, s].add(t)
    shared = Counter((a, b) for tracks in sessions.values() for a in tracks for b in tracks if a != b)
    similar = {(a, b): n / math.sqrt(size[a] * size[b]) for (a, b), n in shared.items()}
    now, k = {u: sessions[u, 3] for u in range(60)}, 5
    played = {(u, t) for u, _, t in heard}
    wanted = {u: Counter() for u in now}
    for (a, b), x in similar.items():
        for u, tracks in now.items():
            if a in tracks and (u, b) not in played:
                wanted[u][b] += x

    frames = {
        "now": spark.createDataFrame([(u, 3, t) for u, ts in now.items() for t in ts], "user_id bigint, session_id bigint, track_id bigint"),
        "similar": spark.createDataFrame([(*p, x) for p, x in similar.items()], "track_id bigint, next bigint, similarity double"),
        "played": spark.createDataFrame(sorted(played), "user_id bigint, next bigint"),
    }
    bounds = next_tracks.score_bounds(**frames, k=k)
    found = session_scores(**frames, bounds=bounds, k=k, tie=next_tracks.TIE).collect()
    for u, scores in wanted.items():
        mine = {r["track_id"]: r["score"] for r in found if r["user_id"] == u}
        assert all(math.isclose(scores[t], x) for t, x in mine.items())
        best = sorted(scores, key=lambda t: (-round(scores[t], 9), t))[:k]
        assert best and set(best) <= set(mine)
    assert len(found) < 0.5 * sum(len(s) for s in wanted.values())
