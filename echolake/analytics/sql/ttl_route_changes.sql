-- uses: path_pings
SELECT prb_id, dst_addr, event_timestamp AS changed_at, lag(event_timestamp) OVER w AS previous_at,
       lag(max(ttl)) OVER w AS old_ttl, max(ttl) AS new_ttl,
       lag(min(latency)) OVER w AS old_latency_ms, min(latency) AS new_latency_ms
FROM path_pings
WHERE ttl IS NOT NULL AND rcvd > 0
GROUP BY prb_id, dst_addr, event_timestamp
WINDOW w AS (PARTITION BY prb_id, dst_addr ORDER BY event_timestamp)
QUALIFY old_ttl <> new_ttl
