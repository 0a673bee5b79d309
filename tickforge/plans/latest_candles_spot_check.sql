-- Newest 10 stored candles without counts.
SELECT symbol, window_start, open, high, low, close
FROM ohlc_results ORDER BY window_start DESC, symbol ASC LIMIT 10
