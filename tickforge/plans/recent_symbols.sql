-- Distinct symbols among the newest 100 stored candles.
SELECT DISTINCT symbol FROM (SELECT symbol FROM ohlc_results ORDER BY window_start DESC, symbol ASC LIMIT 100)
