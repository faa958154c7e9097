-- uses: path_pings
WITH moments AS (
    SELECT prb_id, dst_addr, event_timestamp, bool_and(rcvd = 0) AS is_down
    FROM path_pings
    WHERE rcvd >= 0
    GROUP BY ALL
), followed AS (
    SELECT *, min(event_timestamp) FILTER (NOT is_down)
                  OVER (PARTITION BY prb_id, dst_addr ORDER BY event_timestamp DESC) AS recovered_at
    FROM moments
)
SELECT prb_id, dst_addr, min(event_timestamp) AS started_at, max(event_timestamp) AS last_failed_at,
       count(*) AS down_moments, recovered_at, recovered_at - started_at AS duration_s
FROM followed
WHERE is_down
GROUP BY prb_id, dst_addr, recovered_at
HAVING count(*) >= 2
