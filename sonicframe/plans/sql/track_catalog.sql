-- Catalogue: .mp3/.wav files with a 1-18 digit stem joined to the first metadata row of their id.
WITH files AS (
  SELECT substr(path, 25) AS relative_path, regexp_extract(path, '[^/]*$') AS file_name
  FROM audio_files
  WHERE suffix(path, '.mp3') OR suffix(path, '.wav')
), keyed AS (
  SELECT *, CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '(?s)^(.*)\.[^.]*$', 1)
                 ELSE file_name END AS stem
  FROM files
), ids AS (
  SELECT relative_path, file_name, CAST(stem AS BIGINT) AS track_id
  FROM keyed WHERE regexp_full_match(stem, '[0-9]{1,18}')
), meta AS (
  SELECT track_id, album_title, artist_name, track_title FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id
      ORDER BY track_title NULLS LAST, artist_name NULLS LAST, album_title NULLS LAST) AS rn
    FROM raw_tracks) WHERE rn = 1
)
SELECT relative_path, file_name, track_id, album_title, artist_name, track_title
FROM ids JOIN meta USING (track_id)
