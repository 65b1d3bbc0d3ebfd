-- Brute-force exact 5 nearest index files of every index file (self included).
WITH e AS (
  SELECT _id, file,
    list_filter(flatten(list_concat(
      list_filter(spectral_centroid, lambda r: r IS NOT NULL),
      list_filter(mfcc, lambda r: r IS NOT NULL),
      list_filter(zero_crossing_rate, lambda r: r IS NOT NULL))), lambda x: x IS NOT NULL) AS v
  FROM feature_docs
  WHERE spectral_centroid IS NOT NULL AND mfcc IS NOT NULL AND zero_crossing_rate IS NOT NULL
), m AS (
  SELECT _id, file, CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) ELSE 0.0 END AS x FROM e
), c AS (SELECT file, arg_min(x, _id) AS x FROM m GROUP BY file),
k AS (SELECT * FROM c WHERE NOT isnan(x)), b AS (SELECT min(x) AS lo, max(x) AS hi FROM k),
s AS (SELECT file, CASE WHEN hi = lo THEN 0.5 ELSE (x - lo) / (hi - lo) END AS y FROM k, b),
p AS (
  SELECT q.file, n.file AS neighbor, sqrt((q.y - n.y) * (q.y - n.y)) AS distance FROM s q, s n
), r AS (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY round(distance, 9), neighbor) AS rank FROM p
)
SELECT file, CAST(rank AS INTEGER) AS rank, neighbor, distance FROM r WHERE rank <= 5
