-- Prices, traded volume and anomalous minutes per symbol and UTC day.
WITH days AS (
    SELECT symbol, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
           first(price ORDER BY event_time, message_id, arrival_id) AS open,
           max(price) AS high, min(price) AS low,
           last(price ORDER BY event_time, message_id, arrival_id) AS close,
           count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS volume,
           sum(price * volume) AS turnover
    FROM (@decoded_ticks@) WHERE reason IS NULL
    GROUP BY ALL
), moved AS (
    SELECT symbol, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS anomaly_minutes
    FROM (@anomaly_detect@)
    GROUP BY ALL
)
SELECT symbol, day, open, high, low, close,
       (close - open) / nullif(open, 0) * 100 AS price_change_pct,
       ticks, volume, turnover / nullif(volume, 0) AS vwap,
       coalesce(anomaly_minutes, 0) AS anomaly_minutes
FROM days LEFT JOIN moved USING (symbol, day)
