-- Message IDs accepted more than once.
SELECT message_id,
       arg_min(symbol, arrival_id) AS symbol, arg_min(price, arrival_id) AS price,
       count(*) AS copies, min(arrival_id) AS first_arrival_id, max(arrival_id) AS last_arrival_id,
       count(DISTINCT (symbol, price, event_time, volume)) > 1 AS differs
FROM (@decoded_ticks@) WHERE reason IS NULL
GROUP BY message_id HAVING count(*) >= 2
