-- uses: pings
SELECT event_date, dst_addr, count(*) AS samples,
       list_sort(list(latency))[(50 * count(*) + 99) // 100] AS p50_ms,
       list_sort(list(latency))[(90 * count(*) + 99) // 100] AS p90_ms,
       list_sort(list(latency))[(99 * count(*) + 99) // 100] AS p99_ms,
       max(latency) AS max_ms
FROM pings
WHERE dst_addr IS NOT NULL AND event_time IS NOT NULL AND latency IS NOT NULL
GROUP BY event_date, dst_addr
