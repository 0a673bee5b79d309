-- Hourly candles from the shared events table read as ticks.
WITH t AS (
  SELECT event_id AS message_id, event_type AS symbol, value AS price, timezone('UTC', ts) AS event_time
  FROM events WHERE event_type IS NOT NULL AND value IS NOT NULL AND ts IS NOT NULL
)
SELECT symbol, time_bucket(INTERVAL '1 hour', event_time) AS window_start,
       time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' AS window_end,
       first(price ORDER BY event_time, message_id, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, message_id, price) AS close,
       count(*) AS event_count,
       first(message_id ORDER BY event_time, message_id, price) AS first_message_id,
       last(message_id ORDER BY event_time, message_id, price) AS last_message_id
FROM t GROUP BY ALL
