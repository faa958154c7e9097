-- Casting an element's JSON text fails for all but numbers, as strings keep their quotes.
-- uses: decoded_messages, result_elements
WITH packets AS (
    SELECT log_partition, log_offset, position,
           TRY_CAST((element -> '$.rtt')::VARCHAR AS DOUBLE) AS rtt,
           json_exists(element, '$.dup') AS is_duplicate,
           (element ->> '$.x') = '*' AS timed_out
    FROM result_elements
), steps AS (
    SELECT log_partition, log_offset, position,
           abs(rtt - lag(rtt) OVER (PARTITION BY log_partition, log_offset ORDER BY position))
               AS gap
    FROM packets
    WHERE rtt >= 0 AND NOT is_duplicate
)
SELECT log_partition, log_offset, prb_id, dst_addr, event_timestamp,
       (count(*) FILTER (rtt >= 0 AND NOT is_duplicate))::INTEGER AS replies,
       (count(*) FILTER (rtt >= 0 AND is_duplicate))::INTEGER AS duplicates,
       (count(*) FILTER (timed_out))::INTEGER AS timeouts,
       avg(gap) AS jitter_ms
FROM decoded_messages
LEFT JOIN packets USING (log_partition, log_offset)
LEFT JOIN steps USING (log_partition, log_offset, position)
WHERE measurement_type = 'ping' AND json_type(result) = 'ARRAY'
GROUP BY ALL
