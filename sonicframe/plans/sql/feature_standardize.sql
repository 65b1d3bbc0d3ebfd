-- Coefficient profiles standardized per dimension by the mean and the sample standard deviation.
WITH r AS (
  SELECT _id, file, mfcc AS m, spectral_centroid AS s, zero_crossing_rate AS z,
    coalesce(list_filter(mfcc, lambda x: x IS NOT NULL), CAST([] AS DOUBLE[][])) AS rm,
    coalesce(list_filter(spectral_centroid, lambda x: x IS NOT NULL), CAST([] AS DOUBLE[][])) AS rs,
    coalesce(list_filter(zero_crossing_rate, lambda x: x IS NOT NULL), CAST([] AS DOUBLE[][])) AS rz
  FROM feature_docs
), f AS (
  SELECT *,
    (m IS NULL OR s IS NULL OR z IS NULL
      OR coalesce(list_bool_or(list_transform(m, lambda x: x IS NULL)), false)
      OR coalesce(list_bool_or(list_transform(s, lambda x: x IS NULL)), false)
      OR coalesce(list_bool_or(list_transform(z, lambda x: x IS NULL)), false)) AS null_matrix,
    ((m IS NOT NULL AND len(rm) <> 20) OR (s IS NOT NULL AND len(rs) <> 1) OR (z IS NOT NULL AND len(rz) <> 1)) AS bad_rows,
    list_min(list_transform(list_concat(rm, rs, rz), lambda x: len(x))) AS lo,
    list_max(list_transform(list_concat(rm, rs, rz), lambda x: len(x))) AS hi,
    coalesce(list_bool_or(list_transform(flatten(list_concat(rm, rs, rz)),
      lambda x: x IS NULL OR isnan(x) OR x < 0 OR x > 1)), false) AS bad_value
  FROM r
), v AS (SELECT * FROM f WHERE NOT null_matrix AND NOT bad_rows AND NOT bad_value AND lo = hi AND hi > 0),
first AS (SELECT file, min(_id) AS _id FROM v GROUP BY file),
p AS (SELECT v.file, list_transform(list_concat(v.m, v.s, v.z), lambda x: list_avg(x)) AS profile FROM v JOIN first USING (_id)),
e AS (SELECT file, unnest(profile) AS x, unnest(range(len(profile))) AS dim FROM p),
st AS (SELECT dim, avg(x) AS mu, stddev_samp(x) AS sd FROM e GROUP BY dim)
SELECT file, list(CASE WHEN sd > 0 THEN (x - mu) / sd ELSE 0.0 END ORDER BY dim) AS z
FROM e JOIN st USING (dim) GROUP BY file
