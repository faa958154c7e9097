-- uses: path_pings
WITH series AS (
    SELECT prb_id, dst_addr, hour_start, min(latency) AS least
    FROM path_pings
    WHERE latency IS NOT NULL
    GROUP BY ALL
), cuts AS (
    SELECT prb_id, dst_addr, hour_start AS shift_hour,
           (count(*) OVER earlier)::INTEGER AS hours_before,
           (count(*) OVER later)::INTEGER AS hours_after,
           avg(least) OVER earlier AS before_ms, avg(least) OVER later AS after_ms,
           hours_before * var_pop(least) OVER earlier + hours_after * var_pop(least) OVER later
               AS squares
    FROM series
    WINDOW in_time AS (PARTITION BY prb_id, dst_addr ORDER BY hour_start),
           earlier AS (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT * EXCLUDE (squares)
    FROM cuts
    WHERE hours_before >= 4 AND hours_after >= 4
    QUALIFY row_number() OVER (PARTITION BY prb_id, dst_addr
                               ORDER BY round(squares, 7), shift_hour) = 1
)
SELECT * FROM best WHERE abs(after_ms - before_ms) > 10
