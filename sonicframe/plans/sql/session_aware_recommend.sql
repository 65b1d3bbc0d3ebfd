-- Unplayed tracks that other sessions combine with those of each user's current session.
WITH n AS (SELECT * REPLACE (lower(trim(event_type)) AS event_type) FROM play_events),
k AS (SELECT * FROM n WHERE event_type IN ('play', 'complete', 'skip', 'pause', 'like', 'seek')),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM k) WHERE rn = 1),
h AS (SELECT DISTINCT user_id, session_id, track_id FROM d WHERE event_type IN ('play', 'complete') AND track_id IS NOT NULL),
e AS (
  SELECT user_id, session_id, max(ts) AS end_ts FROM d
  WHERE NOT (ts < TIMESTAMP '2000-01-01' OR ts > received_at + INTERVAL 1 DAY) GROUP BY ALL
), cur AS (
  SELECT user_id, session_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_ts DESC, session_id DESC) AS r
    FROM e SEMI JOIN h USING (user_id, session_id)
  ) WHERE r = 1
), t AS (SELECT track_id, count(*) AS n FROM h GROUP BY ALL),
p AS (SELECT a.track_id, b.track_id AS other, count(*) AS n FROM h a JOIN h b USING (user_id, session_id) GROUP BY ALL),
s AS (
  SELECT user_id, session_id, p.other AS track_id, sum(p.n / sqrt(x.n * y.n)) AS score
  FROM cur JOIN h USING (user_id, session_id) JOIN p USING (track_id) JOIN t x USING (track_id) JOIN t y ON y.track_id = p.other
  GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id) AS rank
  FROM s ANTI JOIN h ON s.user_id = h.user_id AND s.track_id = h.track_id
)
SELECT user_id, session_id, CAST(rank AS INTEGER) AS rank, track_id, score FROM r WHERE rank <= 10
