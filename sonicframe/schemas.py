"""Declared schemas of every table the library reads or writes.

Inputs are always read with these schemas, never inferred, so a file that does not fit fails
on entry instead of silently changing types downstream.
"""

from pyspark.sql import types as T

MATRIX = T.ArrayType(T.ArrayType(T.DoubleType()))
VECTOR = T.ArrayType(T.DoubleType())

GENRES = T.StructType(
    [
        T.StructField("genre_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("genre_handle", T.StringType()),
        T.StructField("genre_title", T.StringType()),
        T.StructField("genre_color", T.StringType()),
    ]
)

RAW_ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_active_year_begin", T.StringType()),
        T.StructField("artist_website", T.StringType()),
        T.StructField("artist_bio", T.StringType()),
        T.StructField("artist_members", T.StringType()),
    ]
)

RAW_TRACKS = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("album_title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_title", T.StringType()),
        T.StructField("track_number", T.IntegerType()),
        T.StructField("track_duration", T.StringType()),
        T.StructField("track_genres", T.StringType()),
        T.StructField("track_listens", T.LongType()),
        T.StructField("track_date_created", T.StringType()),
        T.StructField("track_language_code", T.StringType()),
        T.StructField("track_explicit", T.StringType()),
    ]
)

AUDIO_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

FEATURE_DOCS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("mfcc", MATRIX),
        T.StructField("spectral_centroid", MATRIX),
        T.StructField("zero_crossing_rate", MATRIX),
    ]
)

TOPIC = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

PLAY_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ms_played", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

TABLES = {
    "genres": GENRES,
    "raw_artists": RAW_ARTISTS,
    "raw_tracks": RAW_TRACKS,
    "audio_files": AUDIO_FILES,
    "feature_docs": FEATURE_DOCS,
    "feature_docs_added": FEATURE_DOCS,
    "feature_messages": TOPIC,
    "audio_messages": TOPIC,
    "play_events": PLAY_EVENTS,
}
