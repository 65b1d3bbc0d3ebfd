"""Catalogue operators on small hand-built tables, including odd names and repeated metadata."""

from __future__ import annotations

import datetime as dt

from sonicframe.operators import catalog
from sonicframe.sources import audio

ROOT = "file:/data/audio/corpus/"
FILES = "path string, modificationTime timestamp, length bigint, content binary"
TRACKS = "track_id bigint, track_title string, artist_name string, album_title string"


def _files(spark, names):
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(ROOT + n, t, 3, bytearray(b"abc")) for n in names], FILES)


def test_file_keys_odd_names(spark):
    files = _files(spark, ["000/000002.mp3", "002/track 01.mp3", "003/000123 (copy).mp3", "x/ 12.wav",
                           "y/noext", "z/a.b.mp3", "9814/9814352.mp3", "w/1234567890123456789.mp3"])
    rows = {r["relative_path"]: r for r in catalog.file_keys(files, ROOT).collect()}
    assert rows["000/000002.mp3"]["track_id"] == 2 and rows["000/000002.mp3"]["padded_id"] == "000002"
    assert rows["002/track 01.mp3"]["track_id"] is None and rows["002/track 01.mp3"]["stem"] == "track 01"
    assert rows["003/000123 (copy).mp3"]["track_id"] is None
    assert rows["x/ 12.wav"]["track_id"] is None and rows["x/ 12.wav"]["lookup_name"] == " 12.mp3"
    assert rows["y/noext"]["stem"] == "noext"
    assert rows["z/a.b.mp3"]["stem"] == "a.b"
    assert rows["9814/9814352.mp3"]["padded_id"] == "9814352"
    assert rows["w/1234567890123456789.mp3"]["track_id"] is None


def test_listing_filters_extensions_case_sensitively(spark):
    files = _files(spark, ["a.mp3", "b.wav", "c.MP3", "d.txt", "e.flac"])
    got = sorted((r["file"], r["extension"]) for r in audio.list_audio(files, ("mp3", "wav"), ROOT).collect())
    assert got == [("a.mp3", "mp3"), ("b.wav", "wav")]


def test_catalog_first_row_and_drops(spark):
    # File names and metadata made up for the test.
    files = _files(spark, ["000/000002.mp3", "000/000002.wav", "intro.mp3", "000/000005.mp3", "000/000007.mp3"])
    tracks = spark.createDataFrame(
        [(2, "b title", "x", "y"), (2, "a title", "z", "w"), (2, None, "a", "a"), (7, None, "q", "r")], TRACKS
    )
    got = sorted(tuple(r) for r in catalog.track_catalog(files, tracks, ROOT).collect())
    assert got == [
        ("000/000002.mp3", "000002.mp3", 2, "w", "z", "a title"),
        ("000/000002.wav", "000002.wav", 2, "w", "z", "a title"),
        ("000/000007.mp3", "000007.mp3", 7, "r", "q", None),
    ]
    missing = {r["file"]: r["reason"] for r in catalog.audio_files_without_metadata(files, tracks, ROOT).collect()}
    assert missing == {"intro.mp3": "non_numeric_stem", "000005.mp3": "no_metadata"}


def test_artist_lookup_case_rules(spark):
    # Artist names and probes made up for the test, with special case-mapping letters.
    artists = spark.createDataFrame(
        [("Lucky Dragons",), ("Lucky Dragons",), ("İstanbul",), ("Shalo",), (None,)], "artist_name string"
    )
    probes = spark.createDataFrame(
        [("LUCKY DRAGONS",), ("lucky",), ("i̇stanbul",), ("Shalo ",), ("SHALO",), (None,), ("Shal",)], "name string"
    )
    got = {r["name"]: r["found"] for r in catalog.find_artists(artists, probes).collect()}
    assert got == {"LUCKY DRAGONS": True, "lucky": False, "i̇stanbul": True, "Shalo ": False, "SHALO": True,
                   "Shal": False}


def test_metadata_conflicts_null_vs_value(spark):
    cols = ", ".join(f"{c} {'bigint' if c in ('track_id', 'album_id', 'artist_id', 'track_listens') else 'int' if c == 'track_number' else 'string'}"
                     for c in catalog.METADATA_COLUMNS)
    base = [2, 1, "al", 3, "ar", "t", 1, "1:00", "[]", 5, "", "en", "no"]
    copy = list(base)
    revised = list(base)
    revised[5] = None
    revised[9] = 6
    rows = [tuple(base), tuple(copy), tuple(revised), tuple([9] + base[1:]), tuple([9] + base[1:])]
    df = spark.createDataFrame(rows, cols)
    got = {r["track_id"]: (r["n_rows"], r["n_distinct"], r["differing"]) for r in catalog.metadata_conflicts(df).collect()}
    assert got == {2: (3, 2, ["track_listens", "track_title"]), 9: (2, 1, [])}
