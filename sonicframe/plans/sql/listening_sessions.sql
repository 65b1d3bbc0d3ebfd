-- One row per user and session of clean events; times and the last event leave out clock errors.
WITH n AS (
  SELECT event_id, ts, received_at, user_id, session_id, track_id, lower(trim(event_type)) AS event_type FROM play_events
), k AS (SELECT * FROM n WHERE event_type IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM k) WHERE rn = 1),
c AS (SELECT *, NOT (ts < TIMESTAMP '2000-01-01' OR ts > received_at + INTERVAL 1 DAY) AS sound FROM d),
l AS (
  SELECT user_id, session_id, event_type, track_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, session_id ORDER BY ts DESC, event_id DESC) AS r FROM c WHERE sound
  ) WHERE r = 1
), s AS (
  SELECT user_id, session_id, min(ts) FILTER (WHERE sound) AS start_ts, max(ts) FILTER (WHERE sound) AS end_ts,
    count(*) AS events, count(*) FILTER (WHERE event_type IN ('play', 'complete')) AS plays,
    count(DISTINCT track_id) FILTER (WHERE event_type IN ('play', 'complete')) AS tracks_played,
    count(*) FILTER (WHERE event_type = 'complete') AS completes, count(*) FILTER (WHERE event_type = 'skip') AS skips
  FROM c GROUP BY ALL
)
SELECT s.user_id, s.session_id, start_ts, end_ts, l.event_type AS last_event_type, l.track_id AS last_track_id,
  events, plays, tracks_played, completes, skips, CASE WHEN plays > 0 THEN completes / plays END AS share_completed
FROM s LEFT JOIN l ON s.user_id = l.user_id AND s.session_id = l.session_id
