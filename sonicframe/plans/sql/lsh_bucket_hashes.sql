-- Bucket of every scaled vector in each of the five default hash tables (bucket length 0.1).
WITH e AS (
  SELECT _id, file,
    list_filter(flatten(list_concat(
      list_filter(spectral_centroid, lambda r: r IS NOT NULL),
      list_filter(mfcc, lambda r: r IS NOT NULL),
      list_filter(zero_crossing_rate, lambda r: r IS NOT NULL))), lambda x: x IS NOT NULL) AS v
  FROM feature_docs
  WHERE spectral_centroid IS NOT NULL AND mfcc IS NOT NULL AND zero_crossing_rate IS NOT NULL
), m AS (SELECT _id, file, CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) ELSE 0.0 END AS x FROM e),
c AS (SELECT file, arg_min(x, _id) AS x FROM m GROUP BY file),
k AS (SELECT * FROM c WHERE NOT isnan(x)), b AS (SELECT min(x) AS lo, max(x) AS hi FROM k),
s AS (SELECT file, CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END AS y FROM k, b),
-- The jobs' default projections for one-dimensional vectors (seed 7): tables 0..4 have signs +1, +1, -1, -1, -1.
proj AS (SELECT * FROM (VALUES (0, 1.0), (1, 1.0), (2, -1.0), (3, -1.0), (4, -1.0)) t(hash_table, u)),
bk AS (SELECT file, y, hash_table, CAST(floor((y * u) / 0.1) AS BIGINT) AS bucket FROM s, proj)
SELECT file, CAST(hash_table AS INTEGER) AS hash_table, bucket FROM bk
