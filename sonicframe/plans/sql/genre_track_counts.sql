-- Distinct tracks and clean play/complete events per root genre.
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
  FROM raw_tracks WHERE track_genres IS NOT NULL AND json_valid(track_genres)
    AND json_type(track_genres) = 'ARRAY'
), ids AS (
  SELECT DISTINCT track_id, CAST(g.genre_id AS BIGINT) AS genre_id
  FROM parsed WHERE regexp_full_match(g.genre_id, '[0-9]{1,18}')
), tr AS (SELECT DISTINCT ids.track_id, roots.root_id FROM ids JOIN roots USING (genre_id)),
n AS (SELECT event_id, received_at, track_id, lower(trim(event_type)) AS event_type FROM play_events),
k AS (SELECT * FROM n WHERE event_type IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM k) WHERE rn = 1),
pt AS (SELECT track_id, count(*) AS plays FROM d WHERE event_type IN ('play', 'complete') AND track_id IS NOT NULL GROUP BY 1),
per_root AS (
  SELECT root_id, count(*) AS tracks, sum(coalesce(plays, 0)) AS plays FROM tr LEFT JOIN pt USING (track_id) GROUP BY 1
)
SELECT g.genre_id, g.genre_title, CAST(coalesce(tracks, 0) AS BIGINT) AS tracks, CAST(coalesce(plays, 0) AS BIGINT) AS plays
FROM genres g LEFT JOIN per_root r ON r.root_id = g.genre_id
WHERE g.parent_id = 0
