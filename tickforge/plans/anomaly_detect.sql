-- One-minute candles that moved at least 2% open to close.
SELECT symbol, window_start, price_change_pct,
       TRY_CAST(round(price_change_pct, 4) AS DECIMAL(8,4)) AS stored_pct, open, close
FROM (@price_change@)
WHERE price_change_pct IS NOT NULL AND abs(price_change_pct) >= 2.0
