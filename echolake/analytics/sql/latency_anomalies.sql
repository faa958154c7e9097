-- uses: path_pings
WITH hours AS (
    SELECT prb_id, dst_addr, hour_start, list_sort(list(latency))[(count(*) + 1) // 2] AS latency_ms
    FROM path_pings
    WHERE latency IS NOT NULL
    GROUP BY prb_id, dst_addr, hour_start
), histories AS (
    SELECT now.*, list_sort(list(past.latency_ms)) AS history
    FROM hours AS now
    JOIN hours AS past USING (prb_id, dst_addr)
    WHERE date_diff('hour', past.hour_start, now.hour_start) BETWEEN 1 AND 24
    GROUP BY ALL
), baselines AS (
    SELECT *, len(history)::INTEGER AS history_hours,
           history[(len(history) + 1) // 2] AS baseline_ms
    FROM histories
)
SELECT * EXCLUDE (history),
       list_sort([abs(one - baseline_ms) FOR one IN history])[(history_hours + 1) // 2] AS spread_ms
FROM baselines
WHERE history_hours >= 6 AND latency_ms > baseline_ms + greatest(5 * spread_ms, 10)
