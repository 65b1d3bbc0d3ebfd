-- Keys of every audio file: basename, stem, numeric id, padded id, feature lookup name.
WITH b AS (
  SELECT substr(path, 25) AS relative_path, regexp_extract(path, '[^/]*$') AS file FROM audio_files
), s AS (
  SELECT *, CASE WHEN contains(file, '.') THEN regexp_extract(file, '(?s)^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM b
), t AS (
  SELECT *, CASE WHEN regexp_full_match(stem, '[0-9]{1,18}') THEN CAST(stem AS BIGINT) END AS track_id FROM s
)
SELECT relative_path, file, stem, track_id,
       CASE WHEN track_id IS NOT NULL THEN printf('%06d', track_id) END AS padded_id,
       stem || '.mp3' AS lookup_name
FROM t
