"""The best unowned items per user, compared with all products."""

from __future__ import annotations

import numpy as np

from sonicframe.operators.top_products import top_products


def test_best_products_without_what_users_have(spark):
    # Vectors made up for the test; a few items are much longer than the rest, and user 0 has nearly all of them.
    rng = np.random.default_rng(5)
    users = np.round(rng.normal(size=(40, 3)), 1)
    items = np.round(rng.normal(size=(2500, 3)), 1) * np.where(rng.random(2500) < 0.02, 8, 1)[:, None]
    had = {(0, i) for i in range(2496)} | {(int(u), int(i)) for u, i in zip(rng.integers(1, 39, 900), rng.integers(0, 2500, 900))}
    frames = [spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)], "id int, features array<float>") for x in (users, items)]
    found = top_products(*frames, spark.createDataFrame(sorted(had), "user int, item int"), 5).collect()
    scores = users @ items.T
    for u in range(len(users)):
        mine = sorted((r["rank"], r["item"], r["score"]) for r in found if r["user"] == u)
        best = sorted((s for i, s in enumerate(scores[u]) if (u, i) not in had), reverse=True)[:5]
        assert [r for r, _, _ in mine] == list(range(1, len(best) + 1)) and len({i for _, i, _ in mine}) == len(best)
        assert np.allclose([s for _, _, s in mine], best, atol=1e-4)
        assert all((u, i) not in had and abs(scores[u, i] - s) < 1e-4 for _, i, s in mine)
