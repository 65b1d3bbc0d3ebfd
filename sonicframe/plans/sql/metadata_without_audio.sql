-- Track ids with metadata rows but no .mp3/.wav file of that id.
WITH files AS (
  SELECT regexp_extract(path, '[^/]*$') AS file FROM audio_files WHERE suffix(path, '.mp3') OR suffix(path, '.wav')
), s AS (
  SELECT CASE WHEN contains(file, '.') THEN regexp_extract(file, '(?s)^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM files
), ids AS (
  SELECT CAST(stem AS BIGINT) AS track_id FROM s WHERE regexp_full_match(stem, '[0-9]{1,18}')
)
SELECT track_id, count(*) AS n_rows FROM raw_tracks
WHERE track_id NOT IN (SELECT track_id FROM ids)
GROUP BY track_id
