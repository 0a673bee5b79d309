-- Stored candles after the guarded upsert of candle firings (created_at of new keys is job time).
WITH c AS (
  SELECT symbol, window_start, window_end, open, high, low, close, event_count, first_message_id,
         last_message_id, created_at, 0 AS src, NULL::TIMESTAMPTZ AS fa, NULL::BIGINT AS fid
  FROM ohlc_results
  UNION ALL
  SELECT symbol, window_start, window_end, CAST(open AS DECIMAL(12,2)), CAST(high AS DECIMAL(12,2)),
         CAST(low AS DECIMAL(12,2)), CAST(close AS DECIMAL(12,2)), event_count, first_message_id,
         last_message_id, NULL, 1, fired_at, firing_id
  FROM candle_firings
), r AS (
  SELECT *, row_number() OVER w AS rn,
         first(last_message_id) OVER (PARTITION BY symbol, window_start ORDER BY src, fa, fid
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS init_last,
         last(last_message_id IGNORE NULLS) OVER (PARTITION BY symbol, window_start ORDER BY src, fa, fid
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_last
  FROM c WINDOW w AS (PARTITION BY symbol, window_start ORDER BY src, fa, fid)
), k AS (
  SELECT *, rn > 1 AND init_last IS NOT NULL AND last_message_id IS NOT NULL
            AND last_message_id <> prev_last AS kept FROM r
)
SELECT symbol, window_start,
       first(window_end ORDER BY rn) AS window_end, first(open ORDER BY rn) AS open,
       greatest(first(high ORDER BY rn), max(high) FILTER (WHERE kept)) AS high,
       least(first(low ORDER BY rn), min(low) FILTER (WHERE kept)) AS low,
       CASE WHEN bool_or(kept) THEN last(close ORDER BY rn) FILTER (WHERE kept) ELSE first(close ORDER BY rn) END AS close,
       CASE WHEN bool_or(kept) THEN last(event_count ORDER BY rn) FILTER (WHERE kept) ELSE first(event_count ORDER BY rn) END AS event_count,
       first(first_message_id ORDER BY rn) AS first_message_id,
       CASE WHEN bool_or(kept) THEN last(last_message_id ORDER BY rn) FILTER (WHERE kept) ELSE first(last_message_id ORDER BY rn) END AS last_message_id
FROM k GROUP BY symbol, window_start
