-- One alert per firing that moved 2% or more.
SELECT symbol, window_start, firing_no, (close - open) / open * 100 AS price_change_pct, open, close,
       'ANOMALY: ' || symbol || ' moved ' || printf('%.2f', (close - open) / open * 100) || '%' AS alert
FROM (@candle_stream_revisions@)
WHERE open <> 0 AND abs((close - open) / open * 100) >= 2.0
