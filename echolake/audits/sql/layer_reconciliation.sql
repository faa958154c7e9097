-- results: decoded_frames
-- uses: timed_results
SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS frames,
       count(log_offset) AS bronze_rows,
       count(*) FILTER (is_ping) AS silver_rows,
       count(*) FILTER (is_ping AND dst_addr IS NULL) AS no_destination,
       count(dst_addr) FILTER (is_ping AND prb_id IS NULL) AS no_probe,
       count(dst_addr) FILTER (is_ping AND prb_id IS NOT NULL AND event_time IS NULL) AS no_time,
       silver_rows - no_destination - no_probe - no_time AS fact_measurements
FROM feed_frames
LEFT JOIN (SELECT *, measurement_type = 'ping' AS is_ping FROM timed_results)
       ON log_offset = frame_id
GROUP BY received_hour
