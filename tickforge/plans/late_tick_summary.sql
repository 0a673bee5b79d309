-- Accepted ticks per symbol and lateness label.
SELECT symbol, label, count(*) AS ticks FROM (@late_tick_audit@) GROUP BY ALL
