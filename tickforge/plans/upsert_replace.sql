-- Per key, the stored row or firing with the largest count, ties to the earliest (created_at of new keys is job time).
WITH c AS (
  SELECT symbol, window_start, window_end, open, high, low, close, event_count, first_message_id,
         last_message_id, 0 AS src, NULL::TIMESTAMPTZ AS fa, NULL::BIGINT AS fid
  FROM ohlc_results
  UNION ALL
  SELECT symbol, window_start, window_end, CAST(open AS DECIMAL(12,2)), CAST(high AS DECIMAL(12,2)),
         CAST(low AS DECIMAL(12,2)), CAST(close AS DECIMAL(12,2)), event_count, first_message_id,
         last_message_id, 1, fired_at, firing_id
  FROM candle_firings
)
SELECT symbol, window_start, window_end, open, high, low, close, event_count, first_message_id, last_message_id
FROM c QUALIFY row_number() OVER (PARTITION BY symbol, window_start
                                  ORDER BY event_count DESC NULLS LAST, src, fa, fid) = 1
