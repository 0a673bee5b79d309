-- Alert line per one-minute anomaly.
SELECT symbol, window_start, 'ANOMALY: ' || symbol || ' moved ' || printf('%.2f', price_change_pct) || '%' AS alert
FROM (@anomaly_detect@)
