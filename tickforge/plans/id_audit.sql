-- Requests the ID generator would refuse, first reason.
WITH r AS (
  SELECT *, CASE WHEN datacenter_id IS NULL OR datacenter_id NOT BETWEEN 0 AND 31 THEN 'bad_datacenter'
                 WHEN machine_id IS NULL OR machine_id NOT BETWEEN 0 AND 31 THEN 'bad_machine'
                 WHEN clock_ms IS NULL THEN 'no_clock'
                 WHEN clock_ms < 1704067200000 OR clock_ms >= 1704067200000 + (1::BIGINT << 41) THEN 'clock_out_of_range'
            END AS problem
  FROM id_requests
), b AS (
  SELECT request_id, clock_ms,
         max(clock_ms) OVER (PARTITION BY datacenter_id, machine_id ORDER BY request_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM r WHERE problem IS NULL
)
SELECT request_id, problem AS reason, NULL::BIGINT AS regression_ms FROM r WHERE problem IS NOT NULL
UNION ALL
SELECT request_id, 'clock_backwards', seen - clock_ms FROM b WHERE clock_ms < seen
