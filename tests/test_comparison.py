"""Recommenders compared on later listening: nothing from after the split may reach a recommendation."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from sonicframe.operators import evaluation, events
from sonicframe.plans import activity, comparison
from sonicframe.sources import tables

METHODS = {"popularity", "content", "session", "collaborative"}


@pytest.fixture(scope="module")
def compared(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("comparison"))
    return comparison.recommender_comparison(spark, sf0001, out=out), out


def _lists(spark, out):
    return {m: sorted(map(tuple, spark.read.parquet(f"{out}/lists/{m}").collect()), key=str) for m in METHODS}


def test_every_method_is_scored_on_the_same_users(compared):
    rows = {(r["method"], r["k"]): r for r in compared[0].collect()}
    assert set(rows) == {(m, k) for m in METHODS for k in (5, 10)}
    assert len({r["users"] for r in rows.values()}) == 1
    for m in METHODS:
        assert rows[m, 10]["recall"] >= rows[m, 5]["recall"] and rows[m, 10]["distinct_tracks"] >= rows[m, 5]["distinct_tracks"]
        assert 0 < rows[m, 5]["served"] <= rows[m, 5]["users"]
    assert rows["popularity", 5]["served"] == rows["popularity", 5]["users"]


def test_later_events_move_no_recommendation(spark, sf0001, compared, tmp_path):
    """Later plays get another track, so users and hits change, but nobody's lists do."""
    for name in ("feature_docs", "raw_tracks"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path)
    later = F.col("ts") >= F.lit(activity.SPLIT).cast("timestamp")
    changed = tables.read_table(spark, sf0001, "play_events").withColumn("track_id", F.when(later, 2 + F.col("event_id") % 40).otherwise(F.col("track_id")))
    changed.write.parquet(str(tmp_path / "play_events.parquet"))
    comparison.recommender_comparison(spark, str(tmp_path), out=str(tmp_path / "out"))
    before, after = _lists(spark, compared[1]), _lists(spark, str(tmp_path / "out"))
    for method in METHODS - {"popularity"}:
        assert before[method] == after[method]
    users = {r[0] for r in before["popularity"]} & {r[0] for r in after["popularity"]}  # it lists for the users to be scored
    assert users and [r for r in before["popularity"] if r[0] in users] == [r for r in after["popularity"] if r[0] in users]


def test_popular_tracks_skip_what_was_played(spark, sf0001, compared):
    clean = activity.clean_event_table(spark, sf0001)
    train = evaluation.training_events(clean, activity.SPLIT)
    ranks = {r["track_id"]: r["rank"] for r in events.popularity(train, tables.read_table(spark, sf0001, "raw_tracks")).collect()}
    played = {}
    for user, track in events.played_tracks(train).collect():
        played.setdefault(user, set()).add(track)
    listed = {}
    for user, _, track in _lists(spark, compared[1])["popularity"]:
        listed.setdefault(user, set()).add(track)
    for user in {r["user_id"] for r in evaluation.relevant_tracks(clean, activity.SPLIT).collect()}:
        assert listed[user] == set(sorted(ranks.keys() - played.get(user, set()), key=ranks.get)[:10])
