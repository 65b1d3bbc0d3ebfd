-- Plays, listeners, likes, skips, skip rate and a tie-free rank per track of clean events.
WITH n AS (
  SELECT event_id, received_at, user_id, track_id, lower(trim(event_type)) AS event_type FROM play_events
), k AS (SELECT * FROM n WHERE event_type IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM k) WHERE rn = 1),
t AS (
  SELECT track_id,
    coalesce(track_id IN (SELECT track_id FROM raw_tracks), false) AS in_catalog,
    count(*) FILTER (WHERE event_type IN ('play', 'complete')) AS plays,
    count(DISTINCT user_id) FILTER (WHERE event_type IN ('play', 'complete')) AS listeners,
    count(*) FILTER (WHERE event_type = 'like') AS likes,
    count(*) FILTER (WHERE event_type = 'skip') AS skips
  FROM d WHERE track_id IS NOT NULL GROUP BY track_id
)
SELECT track_id, in_catalog, plays, listeners, likes, skips,
  CASE WHEN plays + skips > 0 THEN skips / (plays + skips) END AS skip_rate,
  CAST(row_number() OVER (ORDER BY plays DESC, track_id) AS INTEGER) AS rank
FROM t
