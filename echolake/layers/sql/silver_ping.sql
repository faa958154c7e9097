-- uses: pings
SELECT fw, mver, af, ip_version, dst_addr, src_addr, proto, ttl, size, sent, rcvd,
       avg_latency_ms, min_latency_ms, max_latency_ms, msm_id, prb_id, event_timestamp,
       event_time, measurement_type, packet_loss, is_success, is_failed, event_date, event_hour
FROM pings
