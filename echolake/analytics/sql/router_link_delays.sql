-- uses: silver_traceroute_hops
SELECT near.hop_addr AS from_addr, far.hop_addr AS to_addr, count(*) AS crossings,
       count(DISTINCT near.prb_id) AS probes, count(DISTINCT near.dst_addr) AS destinations,
       list_sort(list(far.min_rtt_ms - near.min_rtt_ms))[(count(*) + 1) // 2] AS median_delay_ms
FROM silver_traceroute_hops AS near
JOIN silver_traceroute_hops AS far USING (log_partition, log_offset)
WHERE far.position = near.position + 1 AND far.hop = near.hop + 1 AND far.hop_addr <> near.hop_addr
GROUP BY from_addr, to_addr
