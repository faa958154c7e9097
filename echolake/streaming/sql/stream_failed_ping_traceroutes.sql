-- uses: timed_results, path_pings
WITH failures AS (
    SELECT DISTINCT prb_id, dst_addr, event_timestamp AS failed_at FROM path_pings WHERE rcvd = 0
), traces AS (
    SELECT DISTINCT prb_id, dst_addr, event_timestamp AS traced_at
    FROM timed_results
    WHERE measurement_type = 'traceroute' AND event_time IS NOT NULL
)
SELECT failures.*, traced_at, traced_at - failed_at AS offset_s
FROM failures
LEFT JOIN traces ON failures.prb_id = traces.prb_id AND failures.dst_addr = traces.dst_addr
                AND abs(traced_at - failed_at) <= 900
