"""Feature-store loads are idempotent; CSV metadata exports survive a round trip byte for byte."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sonicframe import schemas
from sonicframe.sources import feature_store, metadata

DOCS = ("_id string, file string, mfcc array<array<double>>, spectral_centroid array<array<double>>, "
        "zero_crossing_rate array<array<double>>")
BATCH = ("relative_path string, file string, mfcc array<array<double>>, spectral_centroid array<array<double>>, "
         "zero_crossing_rate array<array<double>>")


def test_incremental_load_is_idempotent(spark, tmp_store):
    stored = spark.createDataFrame(
        [("aa" * 12, "a.mp3", [[0.0]], [[0.0]], [[0.0]]), ("ab" * 12, "a.mp3", [[1.0]], [[0.0]], [[0.0]])], DOCS)
    feature_store.create(stored, tmp_store)
    batch = spark.createDataFrame(
        [("x/a.mp3", "a.mp3", [[0.5]], [[0.5]], [[0.5]]), ("y/b.mp3", "b.mp3", [[0.2]], [[0.2]], [[0.2]]),
         ("x/b.mp3", "b.mp3", [[0.3]], [[0.3]], [[0.3]]), ("z/c.mp3", "c.mp3", [[0.4]], [[0.4]], [[0.4]])], BATCH)
    first = feature_store.load(spark, tmp_store, batch).collect()
    assert sorted(r["file"] for r in first) == ["a.mp3", "a.mp3", "b.mp3", "c.mp3"]
    b = [r for r in first if r["file"] == "b.mp3"][0]
    assert b["mfcc"] == [[0.3]] and len(b["_id"]) == 24 and all(c in "0123456789abcdef" for c in b["_id"])
    second = feature_store.load(spark, tmp_store, batch).collect()
    assert sorted(map(tuple, second)) == sorted(map(tuple, first))
    leftover = os.path.join(tmp_store, "staging", "probe-left-by-a-stop")
    spark.createDataFrame([("cc" * 12, "d.mp3", None, None, None)], DOCS).write.parquet(leftover)
    third = feature_store.read(spark, tmp_store).collect()
    assert sorted(map(tuple, third)) == sorted(map(tuple, first))


def test_csv_round_trip_keeps_text(spark, tmp_store):
    # Titles made up for the test: commas, doubled quotes, newlines, padding, empty vs null.
    rows = [(2, 1, 'Album, "Live"', 3, " Artist ", 'Line one\nline "two"', 1, "1:02", "[]", 5, "", "en", None),
            (3, None, None, 4, "Zoë 光", "", None, None, None, None, None, None, "yes")]
    df = spark.createDataFrame(rows, schemas.RAW_TRACKS)
    path = os.path.join(tmp_store, "csv")
    metadata.write_csv(df, path)
    back = metadata.ingest_csv(spark, path, os.path.join(tmp_store, "pq"), expected_records=2)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])
    assert back.where(F.col("track_title") == "").count() == 1


def test_csv_without_schema_reads_text(spark, tmp_store):
    path = os.path.join(tmp_store, "genres")
    os.makedirs(path)
    with open(os.path.join(path, "genres.csv"), "w", encoding="utf-8") as fh:
        fh.write('genre_id,title,parent\n1,"Rock, loud",0\n2,,1\n')
    rows = metadata.read_csv(spark, path, schema=None).collect()
    assert [tuple(r) for r in rows] == [("1", "Rock, loud", "0"), ("2", None, "1")]
