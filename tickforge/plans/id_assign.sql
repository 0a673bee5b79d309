-- Time-ordered IDs per worker: slot = i + running max(clock * 4096 - i).
WITH v AS (
  SELECT *, row_number() OVER w - 1 AS i FROM id_requests
  WHERE datacenter_id BETWEEN 0 AND 31 AND machine_id BETWEEN 0 AND 31
    AND clock_ms >= 1704067200000 AND clock_ms < 1704067200000 + (1::BIGINT << 41)
  WINDOW w AS (PARTITION BY datacenter_id, machine_id ORDER BY request_id)
), s AS (
  SELECT *, i + max(clock_ms * 4096 - i) OVER (PARTITION BY datacenter_id, machine_id ORDER BY request_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS slot
  FROM v
)
SELECT request_id,
       ((slot // 4096 - 1704067200000) << 22) | (datacenter_id::BIGINT << 17) | (machine_id::BIGINT << 12) | (slot % 4096) AS id,
       slot // 4096 AS id_ms, CAST(slot % 4096 AS INTEGER) AS sequence
FROM s
