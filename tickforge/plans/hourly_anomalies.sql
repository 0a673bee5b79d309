-- Hourly candles that moved at least 2% open to close.
SELECT symbol, window_start, open, close, (close - open) / open * 100 AS price_change_pct
FROM (@ohlc_hourly@)
WHERE open <> 0 AND abs((close - open) / open * 100) >= 2.0
