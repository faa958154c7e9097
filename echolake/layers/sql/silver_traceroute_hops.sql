-- uses: result_elements
WITH entries AS (
    SELECT log_partition, log_offset, position, prb_id, dst_addr, event_timestamp,
           TRY_CAST(element ->> '$.hop' AS INTEGER) AS hop,
           json_extract(element, '$.result[*]') AS tries
    FROM result_elements
    WHERE measurement_type = 'traceroute' AND json_type(element, '$.hop') = 'UBIGINT'
      AND hop BETWEEN 1 AND 255
), answers AS (
    SELECT log_partition, log_offset, position, attempt ->> '$.from' AS addr,
           TRY_CAST((attempt -> '$.rtt')::VARCHAR AS DOUBLE) AS rtt
    FROM (SELECT *, unnest(tries) AS attempt FROM entries)
    WHERE json_type(attempt, '$.from') = 'VARCHAR' AND rtt >= 0
), leaders AS (
    SELECT log_partition, log_offset, position, addr, min(rtt) AS least,
           sum(count(*)) OVER one_hop AS answered
    FROM answers
    GROUP BY log_partition, log_offset, position, addr
    WINDOW one_hop AS (PARTITION BY log_partition, log_offset, position)
    QUALIFY row_number() OVER (one_hop ORDER BY count(*) DESC, addr) = 1
)
SELECT entries.* EXCLUDE (tries), len(tries)::INTEGER AS attempts,
       coalesce(answered, 0)::INTEGER AS replies, addr AS hop_addr, least AS min_rtt_ms
FROM entries
LEFT JOIN leaders USING (log_partition, log_offset, position)
