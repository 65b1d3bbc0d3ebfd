-- Global min and max of the corpus vectors (one per file: smallest _id with no null matrix, NaN left out).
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
), c AS (
  SELECT file, arg_min(x, _id) AS x FROM m GROUP BY file
)
SELECT 0 AS dim, min(x) AS min, max(x) AS max, count(*) AS n FROM c WHERE NOT isnan(x)
