-- uses: timed_results
WITH gaps AS (
    SELECT prb_id, event_timestamp, measurement_type,
           event_timestamp - lag(event_timestamp)
               OVER (PARTITION BY prb_id ORDER BY event_timestamp) AS gap
    FROM timed_results
    WHERE prb_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 5400) OVER (PARTITION BY prb_id ORDER BY event_timestamp) AS n
    FROM gaps
)
SELECT prb_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS results, count(*) FILTER (measurement_type = 'ping') AS ping_results
FROM numbered
GROUP BY prb_id, n
