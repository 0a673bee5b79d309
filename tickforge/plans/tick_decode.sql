-- Accepted tick records as typed ticks.
SELECT arrival_id, message_id, symbol, price, event_time, volume, record_ts
FROM (@decoded_ticks@) WHERE reason IS NULL
