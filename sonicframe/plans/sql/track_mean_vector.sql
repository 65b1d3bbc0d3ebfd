-- Mean of every non-null element of the three matrices of each document with no null matrix.
WITH e AS (
  SELECT _id, file,
    list_filter(flatten(list_concat(
      list_filter(spectral_centroid, lambda r: r IS NOT NULL),
      list_filter(mfcc, lambda r: r IS NOT NULL),
      list_filter(zero_crossing_rate, lambda r: r IS NOT NULL))), lambda x: x IS NOT NULL) AS v
  FROM feature_docs
  WHERE spectral_centroid IS NOT NULL AND mfcc IS NOT NULL AND zero_crossing_rate IS NOT NULL
)
SELECT _id, file, CAST(len(v) AS BIGINT) AS n_values,
       CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) ELSE 0.0 END AS mean,
       [CASE WHEN len(v) > 0 THEN list_sum(v) / len(v) ELSE 0.0 END] AS vector
FROM e
