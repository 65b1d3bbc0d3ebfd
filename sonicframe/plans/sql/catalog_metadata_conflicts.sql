-- Track ids with several metadata rows, their distinct rows and the columns that disagree.
SELECT track_id, count(*) AS n_rows,
  count(DISTINCT (album_id, album_title, artist_id, artist_name, track_title, track_number, track_duration,
                  track_genres, track_listens, track_date_created, track_language_code, track_explicit)) AS n_distinct,
  list_filter([
    CASE WHEN count(DISTINCT album_id) > 1 OR (count(album_id) > 0 AND count(album_id) < count(*)) THEN 'album_id' END,
    CASE WHEN count(DISTINCT album_title) > 1 OR (count(album_title) > 0 AND count(album_title) < count(*)) THEN 'album_title' END,
    CASE WHEN count(DISTINCT artist_id) > 1 OR (count(artist_id) > 0 AND count(artist_id) < count(*)) THEN 'artist_id' END,
    CASE WHEN count(DISTINCT artist_name) > 1 OR (count(artist_name) > 0 AND count(artist_name) < count(*)) THEN 'artist_name' END,
    CASE WHEN count(DISTINCT track_date_created) > 1 OR (count(track_date_created) > 0 AND count(track_date_created) < count(*)) THEN 'track_date_created' END,
    CASE WHEN count(DISTINCT track_duration) > 1 OR (count(track_duration) > 0 AND count(track_duration) < count(*)) THEN 'track_duration' END,
    CASE WHEN count(DISTINCT track_explicit) > 1 OR (count(track_explicit) > 0 AND count(track_explicit) < count(*)) THEN 'track_explicit' END,
    CASE WHEN count(DISTINCT track_genres) > 1 OR (count(track_genres) > 0 AND count(track_genres) < count(*)) THEN 'track_genres' END,
    CASE WHEN count(DISTINCT track_language_code) > 1 OR (count(track_language_code) > 0 AND count(track_language_code) < count(*)) THEN 'track_language_code' END,
    CASE WHEN count(DISTINCT track_listens) > 1 OR (count(track_listens) > 0 AND count(track_listens) < count(*)) THEN 'track_listens' END,
    CASE WHEN count(DISTINCT track_number) > 1 OR (count(track_number) > 0 AND count(track_number) < count(*)) THEN 'track_number' END,
    CASE WHEN count(DISTINCT track_title) > 1 OR (count(track_title) > 0 AND count(track_title) < count(*)) THEN 'track_title' END
  ], lambda x: x IS NOT NULL) AS differing
FROM raw_tracks
GROUP BY track_id
HAVING count(*) > 1
