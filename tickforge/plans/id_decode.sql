-- Stored IDs decoded into time, worker and sequence.
WITH ids AS (
  SELECT id AS v FROM anomalies
  UNION SELECT first_message_id FROM ohlc_results UNION SELECT last_message_id FROM ohlc_results
  UNION SELECT first_message_id FROM candle_firings UNION SELECT last_message_id FROM candle_firings
)
SELECT v AS snowflake_id, (v >> 22) + 1704067200000 AS timestamp_ms,
       strftime(make_timestamp(((v >> 22) + 1704067200000) * 1000), '%Y-%m-%d %H:%M:%S') AS created_at,
       CAST((v >> 17) & 31 AS INTEGER) AS datacenter_id, CAST((v >> 12) & 31 AS INTEGER) AS machine_id,
       CAST(v & 4095 AS INTEGER) AS sequence
FROM ids WHERE v IS NOT NULL
