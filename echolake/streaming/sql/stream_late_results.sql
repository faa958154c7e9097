-- results: decoded_messages
-- uses: timed_results
SELECT log_partition, log_offset, measurement_type, prb_id, event_timestamp,
       (floor(epoch(published_at)) - epoch(event_time))::BIGINT AS lag_s,
       CASE WHEN lag_s IS NULL THEN 'no_time'
            WHEN lag_s > 600 THEN 'late'
            WHEN lag_s < -60 THEN 'future' END AS reason
FROM timed_results
WHERE reason IS NOT NULL
