-- uses: silver_traceroute_hops
WITH route_hops AS (
    SELECT prb_id, dst_addr, event_timestamp, hop, hop_addr
    FROM silver_traceroute_hops
    WHERE prb_id IS NOT NULL AND dst_addr IS NOT NULL AND hop_addr IS NOT NULL
      AND event_timestamp BETWEEN -62135596800 AND 253402300799
    QUALIFY position = min(position) OVER (PARTITION BY log_partition, log_offset, hop)
        AND rank() OVER (PARTITION BY prb_id, dst_addr, event_timestamp
                         ORDER BY log_partition, log_offset) = 1
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY prb_id, dst_addr ORDER BY event_timestamp) AS route_no
    FROM route_hops
)
SELECT prb_id, dst_addr,
       later.event_timestamp AS changed_at, earlier.event_timestamp AS previous_at,
       count(*)::INTEGER AS compared_hops,
       (count(*) FILTER (earlier.hop_addr <> later.hop_addr))::INTEGER AS changed_hops,
       min(hop) FILTER (earlier.hop_addr <> later.hop_addr) AS first_changed_hop,
       arg_min(earlier.hop_addr, hop) FILTER (earlier.hop_addr <> later.hop_addr) AS old_addr,
       arg_min(later.hop_addr, hop) FILTER (earlier.hop_addr <> later.hop_addr) AS new_addr
FROM numbered AS earlier
JOIN numbered AS later USING (prb_id, dst_addr, hop)
WHERE later.route_no = earlier.route_no + 1
GROUP BY ALL
HAVING changed_hops > 0
