-- The 20 most recently detected anomalies, numbered.
SELECT CAST(row_number() OVER (ORDER BY detected_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position,
       symbol, window_start, price_change_pct, open, close
FROM (SELECT * FROM anomalies ORDER BY detected_at DESC NULLS FIRST, id DESC LIMIT 20)
