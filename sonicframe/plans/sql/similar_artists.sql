-- The ten artists that share most listeners with each artist, equal names merged into the smallest id.
WITH a AS (SELECT DISTINCT artist_id, artist_name, lower(trim(artist_name, ' ')) AS name FROM raw_artists),
f AS (SELECT name, min(artist_id) AS merged_id FROM a WHERE name <> '' GROUP BY name),
ids AS (
  SELECT artist_id, coalesce(merged_id, artist_id) AS merged_id
  FROM (SELECT artist_id FROM a UNION SELECT artist_id FROM raw_tracks) LEFT JOIN a USING (artist_id) LEFT JOIN f USING (name)
), k AS (SELECT *, lower(trim(event_type)) AS kind FROM play_events WHERE kind IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM k) WHERE rn = 1),
l AS (
  SELECT DISTINCT merged_id AS artist, user_id
  FROM d JOIN (SELECT track_id, artist_id FROM raw_tracks) USING (track_id) JOIN ids USING (artist_id) WHERE kind IN ('play', 'complete')
), n AS (SELECT artist, count(*) AS n FROM l GROUP BY artist),
p AS (
  SELECT x.artist, y.artist AS other, count(*) AS shared FROM l x JOIN l y USING (user_id) WHERE x.artist <> y.artist GROUP BY ALL
), s AS (
  SELECT p.*, shared / sqrt(x.n * y.n) AS similarity FROM p JOIN n x USING (artist) JOIN n y ON y.artist = p.other
), r AS (SELECT *, row_number() OVER (PARTITION BY artist ORDER BY round(similarity, 9) DESC, other) AS rank FROM s)
SELECT artist AS artist_id, u.artist_name, CAST(rank AS INTEGER) AS rank, other AS similar_id, v.artist_name AS similar_name, shared, similarity
FROM r LEFT JOIN a u ON u.artist_id = artist LEFT JOIN a v ON v.artist_id = other WHERE rank <= 10
