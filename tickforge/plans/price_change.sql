-- Open-to-close percent change of every one-minute candle.
SELECT symbol, window_start, open, close,
       CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS price_change_pct
FROM (@ohlc_minute@)
