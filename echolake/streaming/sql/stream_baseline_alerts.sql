-- results: stored_and_appended_results
-- uses: pings
WITH baselines AS (
    SELECT prb_id, dst_addr, list_sort(list(latency))[(count(*) + 1) // 2] AS baseline_ms
    FROM pings
    WHERE NOT is_appended AND latency IS NOT NULL
    GROUP BY prb_id, dst_addr
    HAVING count(*) >= 20
)
SELECT committed_at, prb_id, dst_addr, event_timestamp, latency AS latency_ms, baseline_ms
FROM pings
JOIN baselines USING (prb_id, dst_addr)
WHERE is_appended AND latency > 2 * baseline_ms
