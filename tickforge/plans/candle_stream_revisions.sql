-- Every firing: first when the watermark passes end + 10 s (if the window holds ticks), one per late tick, one at end of input for windows never fired.
WITH k AS (SELECT * FROM (@kept_ticks@)),
ends AS (SELECT DISTINCT symbol, window_start FROM k WHERE label <> 'dropped'),
fire AS (
  SELECT e.symbol, e.window_start, f.record_ts AS frt, f.arrival_id AS faid
  FROM ends e, LATERAL (
    SELECT record_ts, arrival_id FROM k
    WHERE k.event_time >= e.window_start + INTERVAL '70 seconds'
    ORDER BY record_ts, arrival_id LIMIT 1) f
),
ontime AS (SELECT * FROM k WHERE label = 'on_time'),
firsts AS (
  SELECT o.symbol, o.window_start, any_value(f.faid) AS trig, any_value(f.frt) AS at_ts, any_value(f.faid) AS at_id,
         first(price ORDER BY event_time, message_id, arrival_id) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY event_time, message_id, arrival_id) AS close, count(*) AS event_count,
         first(message_id ORDER BY event_time, message_id, arrival_id) AS first_message_id,
         last(message_id ORDER BY event_time, message_id, arrival_id) AS last_message_id,
         bool_or(f.faid IS NOT NULL) AS fired
  FROM ontime o LEFT JOIN fire f ON f.symbol = o.symbol AND f.window_start = o.window_start
  GROUP BY o.symbol, o.window_start
),
lates AS (
  SELECT l.symbol, l.window_start, l.arrival_id AS trig, l.record_ts AS at_ts, l.arrival_id AS at_id,
         first(x.price ORDER BY x.event_time, x.message_id, x.arrival_id) AS open, max(x.price) AS high,
         min(x.price) AS low, last(x.price ORDER BY x.event_time, x.message_id, x.arrival_id) AS close,
         count(*) AS event_count,
         first(x.message_id ORDER BY x.event_time, x.message_id, x.arrival_id) AS first_message_id,
         last(x.message_id ORDER BY x.event_time, x.message_id, x.arrival_id) AS last_message_id
  FROM k l JOIN k x ON x.symbol = l.symbol AND x.window_start = l.window_start
   AND (x.label = 'on_time' OR (x.label = 'late' AND (x.record_ts, x.arrival_id) <= (l.record_ts, l.arrival_id)))
  WHERE l.label = 'late'
  GROUP BY l.symbol, l.window_start, l.arrival_id, l.record_ts
),
allf AS (
  SELECT symbol, window_start, open, high, low, close, event_count, first_message_id, last_message_id,
         CASE WHEN fired THEN trig END AS trigger_arrival_id,
         CASE WHEN fired THEN at_ts END AS at_ts, CASE WHEN fired THEN at_id END AS at_id
  FROM firsts
  UNION ALL
  SELECT symbol, window_start, open, high, low, close, event_count, first_message_id, last_message_id, trig, at_ts, at_id
  FROM lates
)
SELECT symbol, window_start, window_start + INTERVAL '1 minute' AS window_end, open, high, low, close,
       event_count, first_message_id, last_message_id,
       CAST(row_number() OVER (PARTITION BY symbol, window_start ORDER BY at_ts NULLS LAST, at_id NULLS LAST) AS INTEGER) AS firing_no,
       trigger_arrival_id
FROM allf
