-- Recall against exact neighbours and candidate cost for every bucket length and table count.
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
-- The tuning job's ten stored projections for one-dimensional vectors (seed 7), tables 0..9:
-- signs +1, +1, -1, -1, -1, -1, +1, +1, -1, -1.
proj AS (SELECT * FROM (VALUES (0, 1.0), (1, 1.0), (2, -1.0), (3, -1.0), (4, -1.0), (5, -1.0), (6, 1.0), (7, 1.0),
                               (8, -1.0), (9, -1.0)) t(hash_table, u)),
bl AS (SELECT CAST(x AS DOUBLE) AS bucket_length FROM (VALUES ('0.01'), ('0.02'), ('0.05'), ('0.1'), ('0.2')) t(x)),
nt AS (SELECT * FROM (VALUES (1), (2), (5), (10)) t(num_tables)),
bk AS (
  SELECT s.file, s.y, bl.bucket_length, proj.hash_table,
         CAST(floor((s.y * CAST(proj.u AS DOUBLE)) / bl.bucket_length) AS BIGINT) AS bucket
  FROM s, proj, bl
), pairs AS (
  SELECT DISTINCT q.bucket_length, nt.num_tables, q.file, c.file AS neighbor, sqrt((q.y - c.y) * (q.y - c.y)) AS distance
  FROM bk q JOIN bk c ON q.bucket_length = c.bucket_length AND q.hash_table = c.hash_table AND q.bucket = c.bucket
  JOIN nt ON q.hash_table < nt.num_tables
), cand AS (SELECT bucket_length, num_tables, file, count(*) AS candidates FROM pairs GROUP BY ALL),
approx AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucket_length, num_tables, file
                                              ORDER BY round(distance, 9), neighbor) AS rank FROM pairs)
  WHERE rank <= 5
), ex AS (
  SELECT * FROM (SELECT a.file, b.file AS neighbor,
                        row_number() OVER (PARTITION BY a.file ORDER BY round(sqrt((a.y - b.y) * (a.y - b.y)), 9), b.file) AS rank
                 FROM s a, s b)
  WHERE rank <= 5
), total AS (SELECT count(*) AS n FROM s),
hits AS (
  SELECT a.bucket_length, a.num_tables, a.file, count(*) AS n, count(ex.neighbor) AS h
  FROM approx a LEFT JOIN ex ON ex.file = a.file AND ex.neighbor = a.neighbor GROUP BY ALL
), per AS (
  SELECT bucket_length, num_tables, sum(h) / (least(5, total.n) * total.n) AS recall_at_k,
         sum(CASE WHEN hits.n < 5 THEN 1 ELSE 0 END) AS short_results
  FROM hits, total GROUP BY bucket_length, num_tables, total.n
), mc AS (SELECT bucket_length, num_tables, avg(candidates) AS mean_candidates FROM cand GROUP BY ALL),
res AS (SELECT per.*, mc.mean_candidates FROM per JOIN mc USING (bucket_length, num_tables))
SELECT bucket_length, CAST(num_tables AS INTEGER) AS num_tables, recall_at_k, mean_candidates,
  CAST(short_results AS BIGINT) AS short_results,
  row_number() OVER (ORDER BY CASE WHEN recall_at_k >= 0.95 THEN 0 ELSE 1 END,
                              CASE WHEN recall_at_k >= 0.95 THEN mean_candidates END,
                              CASE WHEN recall_at_k < 0.95 THEN -recall_at_k END,
                              CASE WHEN recall_at_k < 0.95 THEN mean_candidates END,
                              num_tables, bucket_length DESC) = 1 AS chosen
FROM res
