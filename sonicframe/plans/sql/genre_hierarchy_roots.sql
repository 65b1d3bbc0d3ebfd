-- Walk every genre up to its root; a walk to an unknown parent or around a cycle is broken.
WITH RECURSIVE w(start, cur, path, state) AS (
  SELECT genre_id, genre_id, [genre_id], CASE WHEN parent_id = 0 THEN 'done' ELSE 'open' END FROM genres
  UNION ALL
  SELECT w.start, g.parent_id, list_prepend(g.parent_id, w.path),
    CASE WHEN p.genre_id IS NULL THEN 'bad'
         WHEN list_contains(w.path, g.parent_id) THEN 'bad'
         WHEN p.parent_id = 0 THEN 'done' ELSE 'open' END
  FROM w JOIN genres g ON g.genre_id = w.cur LEFT JOIN genres p ON p.genre_id = g.parent_id
  WHERE w.state = 'open'
)
SELECT start AS genre_id,
  CASE WHEN state = 'done' THEN cur END AS root_id,
  CAST(CASE WHEN state = 'done' THEN len(path) - 1 END AS INTEGER) AS depth,
  CASE WHEN state = 'done' THEN path END AS path
FROM w WHERE state <> 'open'
