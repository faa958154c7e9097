-- The elements of each message's array "result", numbered from 1.
-- uses: decoded_messages
SELECT * EXCLUDE (elements), unnest(elements) AS element,
       generate_subscripts(elements, 1)::INTEGER AS position
FROM (
    SELECT log_partition, log_offset, measurement_type, prb_id, dst_addr, event_timestamp,
           json_extract(result, '$[*]') AS elements
    FROM decoded_messages
    WHERE json_type(result) = 'ARRAY'
)
