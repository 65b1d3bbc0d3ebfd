-- Every metadata row as the index page lists it.
SELECT CAST(track_id AS VARCHAR) AS file_name, track_title AS title, artist_name AS artist, album_title AS album
FROM raw_tracks
