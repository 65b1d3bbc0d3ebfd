-- Clean events: known types after trim and lower-case, earliest copy per event id, flags attached.
WITH n AS (
  SELECT event_id, ts, received_at, user_id, session_id, track_id, lower(trim(event_type)) AS event_type,
         CASE WHEN ms_played >= 0 THEN ms_played END AS ms_played, device, country
  FROM play_events
), k AS (SELECT * FROM n WHERE event_type IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM k) WHERE rn = 1)
SELECT event_id, ts, received_at, user_id, session_id, track_id, event_type, ms_played, device, country,
       (ts < TIMESTAMPTZ '2000-01-01 00:00:00+00' OR ts > received_at + INTERVAL 1 DAY) AS clock_error,
       coalesce(track_id IN (SELECT track_id FROM raw_tracks), false) AS in_catalog
FROM d
