-- Share of each rooted index file's 5 nearest other files that share one of its root genres.
WITH RECURSIVE w(start, cur, path, state) AS (
  SELECT genre_id, genre_id, [genre_id], CASE WHEN parent_id = 0 THEN 'done' ELSE 'open' END FROM genres
  UNION ALL
  SELECT w.start, g.parent_id, list_prepend(g.parent_id, w.path),
    CASE WHEN p.genre_id IS NULL THEN 'bad'
         WHEN list_contains(w.path, g.parent_id) THEN 'bad'
         WHEN p.parent_id = 0 THEN 'done' ELSE 'open' END
  FROM w JOIN genres g ON g.genre_id = w.cur LEFT JOIN genres p ON p.genre_id = g.parent_id
  WHERE w.state = 'open'
), roots AS (SELECT start AS genre_id, cur AS root_id FROM w WHERE state = 'done'),
parsed AS (
  SELECT track_id, unnest(from_json(track_genres, '[{"genre_id": "VARCHAR"}]')) AS g
  FROM raw_tracks WHERE track_genres IS NOT NULL AND json_valid(track_genres) AND json_type(track_genres) = 'ARRAY'
), ids AS (
  SELECT DISTINCT track_id, CAST(g.genre_id AS BIGINT) AS genre_id FROM parsed WHERE regexp_full_match(g.genre_id, '[0-9]{1,18}')
), tr AS (SELECT DISTINCT ids.track_id, roots.root_id FROM ids JOIN roots USING (genre_id)),
e AS (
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
fr AS (
  SELECT s.file, tr.root_id FROM s
  JOIN tr ON regexp_full_match(CASE WHEN contains(s.file, '.') THEN regexp_extract(s.file, '(?s)^(.*)\.[^.]*$', 1) ELSE s.file END, '[0-9]{1,18}')
         AND tr.track_id = CAST(CASE WHEN contains(s.file, '.') THEN regexp_extract(s.file, '(?s)^(.*)\.[^.]*$', 1) ELSE s.file END AS BIGINT)
),
q AS (SELECT DISTINCT file FROM fr),
p AS (SELECT a.file, n.file AS neighbor, sqrt((a.y - n.y) * (a.y - n.y)) AS d FROM s a, s n WHERE a.file <> n.file),
r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY round(d, 9), neighbor) AS rank FROM p),
nb AS (SELECT r.file, r.neighbor FROM r JOIN q USING (file) WHERE rank <= 5),
agree AS (
  SELECT nb.file, nb.neighbor,
    EXISTS (SELECT 1 FROM fr f1 JOIN fr f2 ON f1.root_id = f2.root_id WHERE f1.file = nb.file AND f2.file = nb.neighbor) AS a
  FROM nb
), per AS (SELECT file, avg(CASE WHEN a THEN 1.0 ELSE 0.0 END) AS share FROM agree GROUP BY file)
SELECT 5 AS k, count(*) AS queries, avg(coalesce(share, 0.0)) AS mean_agreement FROM q LEFT JOIN per USING (file)
