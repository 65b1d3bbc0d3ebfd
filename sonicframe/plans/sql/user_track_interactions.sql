-- Implicit feedback per user and track from clean events with a track.
WITH n AS (
  SELECT event_id, ts, received_at, user_id, track_id, lower(trim(event_type)) AS event_type,
         CASE WHEN ms_played >= 0 THEN ms_played END AS ms_played
  FROM play_events
), k AS (SELECT * FROM n WHERE event_type IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM k) WHERE rn = 1)
SELECT user_id, track_id,
  count(*) FILTER (WHERE event_type IN ('play', 'complete')) AS plays,
  count(*) FILTER (WHERE event_type = 'complete') AS completes,
  count(*) FILTER (WHERE event_type = 'skip') AS skips,
  count(*) FILTER (WHERE event_type = 'like') AS likes,
  count(*) AS events,
  CAST(coalesce(sum(ms_played), 0) AS BIGINT) AS ms_played,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM d WHERE track_id IS NOT NULL
GROUP BY user_id, track_id
