-- results: stored_and_appended_results
-- uses: pings
SELECT event_date, count(*) FILTER (NOT is_appended) AS rows_before, count(*) AS rows_after,
       bool_or(is_appended) AS rewritten, count(*) FILTER (rcvd > 0) AS successful_measurements,
       avg(avg_latency_ms) AS avg_latency_ms
FROM pings
GROUP BY event_date
