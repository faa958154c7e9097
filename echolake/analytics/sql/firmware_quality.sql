-- uses: pings
SELECT fw, mver, count(DISTINCT prb_id) AS probes, count(*) AS total_measurements,
       avg(is_success) AS availability_rate, avg(usual_availability) AS expected_availability,
       avg(latency) AS avg_latency_ms,
       avg(usual_latency) FILTER (latency IS NOT NULL) AS expected_latency_ms
FROM (
    SELECT *, avg(is_success) OVER (PARTITION BY dst_addr) AS usual_availability,
           avg(latency) OVER (PARTITION BY dst_addr) AS usual_latency
    FROM pings
    WHERE prb_id IS NOT NULL AND dst_addr IS NOT NULL
)
GROUP BY fw, mver
