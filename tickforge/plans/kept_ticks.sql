-- Accepted ticks with their lateness label and arrival position.
WITH t AS (SELECT * FROM (@decoded_ticks@) WHERE reason IS NULL),
m AS (
  SELECT *, time_bucket(INTERVAL '1 minute', event_time) AS window_start,
         max(event_time) OVER (ORDER BY record_ts, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM t
)
SELECT *, CASE WHEN m IS NULL OR m < window_start + INTERVAL '70 seconds' THEN 'on_time'
               WHEN m < window_start + INTERVAL '80 seconds' THEN 'late' ELSE 'dropped' END AS label
FROM m
