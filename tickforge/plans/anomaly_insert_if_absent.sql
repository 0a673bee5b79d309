-- Stored anomalies plus a time-ordered anomaly per qualifying firing whose id is new.
WITH q AS (
  SELECT *, (close - open) / open * 100 AS pct, epoch_us(fired_at) // 1000 AS ms FROM candle_firings
  WHERE open <> 0 AND abs((close - open) / open * 100) >= 2.0
), o AS (
  SELECT *, row_number() OVER (ORDER BY ms, window_start, symbol, event_count, firing_id) - 1 AS i FROM q
), s AS (
  SELECT *, i + max(ms * 4096 - i) OVER (ORDER BY ms, window_start, symbol, event_count, firing_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS slot FROM o
), n AS (
  SELECT ((slot // 4096 - 1704067200000) << 22) | (1::BIGINT << 17) | (2::BIGINT << 12) | (slot % 4096) AS id,
         symbol, window_start, TRY_CAST(round(pct, 4) AS DECIMAL(8,4)) AS price_change_pct,
         CAST(open AS DECIMAL(12,2)) AS open, CAST(close AS DECIMAL(12,2)) AS close, fired_at AS detected_at
  FROM s
)
SELECT * FROM anomalies
UNION ALL
SELECT * FROM n WHERE id NOT IN (SELECT id FROM anomalies)
