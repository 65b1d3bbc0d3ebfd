-- The hash index after adding newer documents: stored bounds and projections, newest usable document per file.
WITH e AS (
  SELECT _id, file, added,
    list_filter(flatten(list_concat(
      list_filter(spectral_centroid, lambda r: r IS NOT NULL),
      list_filter(mfcc, lambda r: r IS NOT NULL),
      list_filter(zero_crossing_rate, lambda r: r IS NOT NULL))), lambda x: x IS NOT NULL) AS v
  FROM (SELECT *, false AS added FROM feature_docs UNION ALL SELECT *, true FROM feature_docs_added)
  WHERE spectral_centroid IS NOT NULL AND mfcc IS NOT NULL AND zero_crossing_rate IS NOT NULL
), m AS (SELECT _id, file, added, CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) ELSE 0.0 END AS x FROM e),
o AS (SELECT * FROM (SELECT file, min(_id) AS _id, arg_min(x, _id) AS x FROM m WHERE NOT added GROUP BY file) WHERE NOT isnan(x)),
a AS (SELECT file, max(_id) AS _id, arg_max(x, _id) AS x FROM m WHERE added AND NOT isnan(x) GROUP BY file),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM o),
-- The jobs' default projections for one-dimensional vectors (seed 7): tables 0..4 have signs +1, +1, -1, -1, -1.
proj AS (SELECT * FROM (VALUES (0, 1.0), (1, 1.0), (2, -1.0), (3, -1.0), (4, -1.0)) t(hash_table, u)),
h AS (
  SELECT file, CAST(hash_table AS INTEGER) AS hash_table, coalesce(a._id, o._id) AS _id,
    CASE WHEN o.file IS NULL THEN 'added' WHEN a.file IS NULL THEN 'kept' ELSE 'rehashed' END AS status,
    CAST(floor(CASE WHEN hi = lo THEN 0.5 ELSE (coalesce(a.x, o.x) - lo) / (hi - lo) END * u / 0.1) AS BIGINT) AS bucket,
    CAST(floor(CASE WHEN hi = lo THEN 0.5 ELSE (o.x - lo) / (hi - lo) END * u / 0.1) AS BIGINT) AS old_bucket
  FROM o FULL JOIN a USING (file), b, proj
)
SELECT file, hash_table, _id, status, bucket, CASE WHEN status <> 'added' THEN old_bucket END AS previous_bucket,
  status <> 'added' AND bucket <> old_bucket AS changed
FROM h
