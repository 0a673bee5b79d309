-- One-hour candles per symbol over accepted ticks.
SELECT symbol, time_bucket(INTERVAL '1 hour', event_time) AS window_start,
       time_bucket(INTERVAL '1 hour', event_time) + INTERVAL '1 hour' AS window_end,
       first(price ORDER BY event_time, message_id, arrival_id) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, message_id, arrival_id) AS close,
       count(*) AS event_count,
       first(message_id ORDER BY event_time, message_id, arrival_id) AS first_message_id,
       last(message_id ORDER BY event_time, message_id, arrival_id) AS last_message_id
FROM (@decoded_ticks@) WHERE reason IS NULL
GROUP BY ALL
