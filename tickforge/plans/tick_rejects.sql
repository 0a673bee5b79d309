-- Rejected tick records with the first failing reason.
SELECT arrival_id, reason, value, record_ts
FROM (@decoded_ticks@) WHERE reason IS NOT NULL
