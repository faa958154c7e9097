-- Bronze pings with all derived columns.
-- uses: timed_results
SELECT *,
       coalesce(MAP {4: 'IPv4', 6: 'IPv6'}[af], 'UNKNOWN') AS ip_version,
       if(avg_value >= 0 AND NOT isnan(avg_value), avg_value, NULL) AS avg_latency_ms,
       if(min_value >= 0 AND NOT isnan(min_value), min_value, NULL) AS min_latency_ms,
       if(max_value >= 0 AND NOT isnan(max_value), max_value, NULL) AS max_latency_ms,
       if(avg_value >= 0 AND isfinite(avg_value), avg_value, NULL) AS latency,
       if(sent > 0, round((sent::BIGINT - rcvd) / sent, 12), NULL) AS packet_loss,
       ((rcvd > 0) IS TRUE)::INTEGER AS is_success,
       ((rcvd = 0) IS TRUE)::INTEGER AS is_failed,
       event_date || '-' || event_hour AS datetime_key
FROM timed_results
WHERE measurement_type = 'ping'
