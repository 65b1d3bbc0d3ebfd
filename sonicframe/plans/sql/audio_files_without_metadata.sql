-- Catalogue candidates left out of the catalogue, with the reason.
WITH files AS (
  SELECT substr(path, 25) AS relative_path, regexp_extract(path, '[^/]*$') AS file
  FROM audio_files WHERE suffix(path, '.mp3') OR suffix(path, '.wav')
), s AS (
  SELECT *, CASE WHEN contains(file, '.') THEN regexp_extract(file, '(?s)^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM files
), t AS (
  SELECT *, CASE WHEN regexp_full_match(stem, '[0-9]{1,18}') THEN CAST(stem AS BIGINT) END AS track_id FROM s
)
SELECT relative_path, file, CASE WHEN track_id IS NULL THEN 'non_numeric_stem' ELSE 'no_metadata' END AS reason
FROM t
WHERE track_id IS NULL OR track_id NOT IN (SELECT track_id FROM raw_tracks WHERE track_id IS NOT NULL)
