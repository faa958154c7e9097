-- One cell per hour and path; it is down if all of its pings failed.
-- uses: path_pings
SELECT hour_start, prb_id, dst_addr, bool_and(is_failed = 1) AS is_down FROM path_pings GROUP BY ALL
