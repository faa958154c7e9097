-- uses: path_pings
SELECT datetime_key, prb_id, dst_addr,
       count(*) AS total_measurements,
       count(*) FILTER (rcvd > 0) AS successful_measurements,
       count(*) FILTER (rcvd = 0) AS failed_measurements,
       avg(avg_latency_ms) AS avg_latency_ms,
       min(min_latency_ms) AS min_latency_ms,
       max(max_latency_ms) AS max_latency_ms,
       avg(trunc(packet_loss)) + avg(packet_loss - trunc(packet_loss)) AS avg_packet_loss,
       avg(is_success) AS availability_rate,
       avg(is_failed) AS failure_rate,
       avg(size) AS avg_packet_size
FROM path_pings
GROUP BY ALL
