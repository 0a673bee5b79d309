-- Lateness labels of events under the stand-in arrival order, hourly windows.
WITH t AS (
  SELECT event_id, timezone('UTC', ts) AS et,
         timezone('UTC', ts) + to_minutes(CAST((((event_id * 7919) % 41) + 41) % 41 AS INTEGER)) AS arr
  FROM events WHERE event_type IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
), g AS (
  SELECT arr, event_id, max(et) AS gmax FROM t GROUP BY arr, event_id
), p AS (
  SELECT arr, event_id,
         max(gmax) OVER (ORDER BY arr, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM g
)
SELECT t.event_id, time_bucket(INTERVAL '1 hour', t.et) AS window_start,
       CASE WHEN p.m IS NULL OR p.m < time_bucket(INTERVAL '1 hour', t.et) + INTERVAL '70 minutes' THEN 'on_time'
            WHEN p.m < time_bucket(INTERVAL '1 hour', t.et) + INTERVAL '80 minutes' THEN 'late'
            ELSE 'dropped' END AS label
FROM t JOIN p ON t.arr = p.arr AND t.event_id = p.event_id
