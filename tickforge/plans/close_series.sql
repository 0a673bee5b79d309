-- Close series per symbol over the newest 100 stored candles.
SELECT symbol, window_start, close,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS INTEGER) AS point_no
FROM (SELECT * FROM ohlc_results ORDER BY window_start DESC, symbol ASC LIMIT 100)
