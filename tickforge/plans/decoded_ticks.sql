-- Every raw tick record with its decoded fields and reject reason (NULL for ticks).
WITH p AS (
  SELECT arrival_id, value, record_ts,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM tick_feed
), f AS (
  SELECT arrival_id, value, record_ts, j,
    CASE WHEN json_type(j, '$.message_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.message_id') AS BIGINT) END AS message_id,
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.volume') AS INTEGER) END AS volume,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR'
         THEN json_extract_string(j, '$.event_time') END AS event_time_text
  FROM p
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(event_time_text, '(Z|[+-]\d{2}:\d{2})$') THEN event_time_text
                            ELSE event_time_text || 'Z' END AS TIMESTAMPTZ) END AS payload_time,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN message_id IS NULL THEN 'no_message_id'
         WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
         WHEN price IS NULL THEN 'no_price' END AS reason
  FROM f
)
SELECT arrival_id, value, record_ts, message_id, symbol, price, volume, event_time_text,
       COALESCE(payload_time, record_ts) AS event_time,
       CASE WHEN payload_time IS NOT NULL THEN 'payload' ELSE 'record' END AS time_source,
       reason
FROM t
