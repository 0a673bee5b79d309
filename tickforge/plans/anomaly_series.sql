-- Bar rows for the latest anomalies.
SELECT position, symbol || chr(10) || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS label,
       price_change_pct AS value,
       CASE WHEN price_change_pct < 0 THEN 'red' WHEN price_change_pct >= 0 THEN 'green' END AS colour
FROM (@latest_anomalies@)
