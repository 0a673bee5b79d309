-- Final one-minute candles over the ticks the stream keeps (not dropped).
SELECT symbol, window_start, window_start + INTERVAL '1 minute' AS window_end,
       first(price ORDER BY event_time, message_id, arrival_id) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, message_id, arrival_id) AS close,
       count(*) AS event_count,
       first(message_id ORDER BY event_time, message_id, arrival_id) AS first_message_id,
       last(message_id ORDER BY event_time, message_id, arrival_id) AS last_message_id
FROM (@kept_ticks@) WHERE label <> 'dropped'
GROUP BY symbol, window_start
