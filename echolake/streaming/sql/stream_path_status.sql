-- uses: path_pings
SELECT prb_id, dst_addr, max(event_timestamp) AS last_seen, last_success,
       count(DISTINCT event_timestamp)
           FILTER (rcvd = 0 AND coalesce(event_timestamp > last_success, true)) AS failures_since,
       CASE WHEN failures_since = 0 THEN 'up'
            WHEN failures_since <= 2 THEN 'failing'
            ELSE 'down' END AS status
FROM (
    SELECT *, max(event_timestamp) FILTER (rcvd > 0)
                  OVER (PARTITION BY prb_id, dst_addr) AS last_success
    FROM path_pings
    WHERE rcvd >= 0
)
GROUP BY prb_id, dst_addr, last_success
