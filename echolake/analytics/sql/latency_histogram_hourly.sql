-- uses: pings
SELECT hour_start, ip_version, lower_ms,
       count(*) FILTER (latency >= lower_ms AND latency < upper_ms) AS samples,
       count(*) FILTER (latency < upper_ms) / count(*) AS cumulative_share
FROM (
    SELECT *, unnest([0, 1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096]) AS lower_ms,
           unnest([1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 'inf'::DOUBLE])
               AS upper_ms
    FROM pings
    WHERE event_time IS NOT NULL AND latency IS NOT NULL
)
GROUP BY hour_start, ip_version, lower_ms
