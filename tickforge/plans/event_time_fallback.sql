-- Which time stamps each accepted tick.
SELECT arrival_id, event_time_text, event_time, time_source
FROM (@decoded_ticks@) WHERE reason IS NULL
