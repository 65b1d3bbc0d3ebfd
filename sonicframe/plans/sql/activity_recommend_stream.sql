-- Each user's 5 nearest unplayed index files to the mean scaled vector of their played tracks.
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
st AS (SELECT *, CASE WHEN contains(file, '.') THEN regexp_extract(file, '(?s)^(.*)\.[^.]*$', 1) ELSE file END AS stem FROM s),
keyed AS (SELECT file, y, CASE WHEN regexp_full_match(stem, '[0-9]{1,18}') THEN CAST(stem AS BIGINT) END AS track_id FROM st),
tf AS (SELECT track_id, arg_min(y, file) AS y FROM keyed WHERE track_id IS NOT NULL GROUP BY 1),
n AS (SELECT event_id, received_at, user_id, track_id, lower(trim(event_type)) AS event_type FROM play_events),
kk AS (SELECT * FROM n WHERE event_type IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM kk) WHERE rn = 1),
p AS (SELECT DISTINCT user_id, track_id FROM d WHERE event_type IN ('play', 'complete') AND track_id IS NOT NULL),
taste AS (SELECT user_id, avg(y) AS t FROM p JOIN tf USING (track_id) GROUP BY user_id),
cands AS (
  SELECT taste.user_id, keyed.file, keyed.track_id, sqrt((taste.t - keyed.y) * (taste.t - keyed.y)) AS distance
  FROM taste, keyed
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = taste.user_id AND p.track_id = keyed.track_id)
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), file) AS rank FROM cands)
SELECT user_id, CAST(rank AS INTEGER) AS rank, file, track_id, distance FROM r WHERE rank <= 5
