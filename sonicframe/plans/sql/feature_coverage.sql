-- Per catalogue track: audio file present, feature documents present, any of them valid.
WITH r AS (
  SELECT _id, file, mfcc AS m, spectral_centroid AS s, zero_crossing_rate AS z,
    coalesce(list_filter(mfcc, lambda x: x IS NOT NULL), CAST([] AS DOUBLE[][])) AS rm,
    coalesce(list_filter(spectral_centroid, lambda x: x IS NOT NULL), CAST([] AS DOUBLE[][])) AS rs,
    coalesce(list_filter(zero_crossing_rate, lambda x: x IS NOT NULL), CAST([] AS DOUBLE[][])) AS rz
  FROM feature_docs
), f AS (
  SELECT _id, file,
    (m IS NULL OR s IS NULL OR z IS NULL
      OR coalesce(list_bool_or(list_transform(m, lambda x: x IS NULL)), false)
      OR coalesce(list_bool_or(list_transform(s, lambda x: x IS NULL)), false)
      OR coalesce(list_bool_or(list_transform(z, lambda x: x IS NULL)), false)) AS null_matrix,
    ((m IS NOT NULL AND len(rm) <> 20) OR (s IS NOT NULL AND len(rs) <> 1) OR (z IS NOT NULL AND len(rz) <> 1)) AS bad_row_count,
    list_min(list_transform(list_concat(rm, rs, rz), lambda x: len(x))) AS lo,
    list_max(list_transform(list_concat(rm, rs, rz), lambda x: len(x))) AS hi,
    coalesce(list_bool_or(list_transform(flatten(list_concat(rm, rs, rz)),
      lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)), false) AS bad_value
  FROM r
), g AS (
  SELECT _id, file, lo, hi, list_filter([
    CASE WHEN bad_row_count THEN 'bad_row_count' END,
    CASE WHEN bad_value THEN 'bad_value' END,
    CASE WHEN coalesce(hi = 0, false) THEN 'empty' END,
    CASE WHEN null_matrix THEN 'null_matrix' END,
    CASE WHEN coalesce(lo <> hi, false) THEN 'ragged' END], lambda x: x IS NOT NULL) AS reasons
  FROM f
),
val AS (SELECT _id, file, len(reasons) = 0 AS valid FROM g),
stem_of AS (
  SELECT *, CASE WHEN contains(name, '.') THEN regexp_extract(name, '(?s)^(.*)\.[^.]*$', 1) ELSE name END AS stem
  FROM (SELECT regexp_extract(path, '[^/]*$') AS name, 'f' AS src, NULL::BOOLEAN AS valid FROM audio_files
        WHERE suffix(path, '.mp3') OR suffix(path, '.wav')
        UNION ALL SELECT file, 'd', valid FROM val)
), keyed AS (SELECT CAST(stem AS BIGINT) AS track_id, src, valid FROM stem_of WHERE regexp_full_match(stem, '[0-9]{1,18}')),
per AS (
  SELECT track_id, bool_or(src = 'f') AS has_audio, count(*) FILTER (WHERE src = 'd') AS n_docs,
         coalesce(bool_or(valid) FILTER (WHERE src = 'd'), false) AS any_valid
  FROM keyed GROUP BY track_id
)
SELECT t.track_id, coalesce(has_audio, false) AS has_audio, coalesce(n_docs, 0) > 0 AS has_features,
       coalesce(any_valid, false) AS has_valid_features, CAST(coalesce(n_docs, 0) AS BIGINT) AS n_docs
FROM (SELECT DISTINCT track_id FROM raw_tracks) t LEFT JOIN per USING (track_id)
