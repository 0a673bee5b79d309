-- Newest 100 stored candles, ties by symbol.
SELECT symbol, window_start, open, high, low, close, event_count
FROM ohlc_results ORDER BY window_start DESC, symbol ASC LIMIT 100
