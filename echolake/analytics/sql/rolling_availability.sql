-- uses: path_pings
WITH hours AS (
    SELECT dst_addr, hour_start, count(*) AS total, sum(is_success) AS successful
    FROM path_pings
    GROUP BY ALL
)
SELECT now.dst_addr, now.hour_start, count(*)::INTEGER AS hours_observed,
       sum(past.total)::BIGINT AS total_measurements,
       sum(past.successful)::BIGINT AS successful_measurements,
       successful_measurements / total_measurements AS availability_rate,
       100 * successful_measurements < 99 * total_measurements AS below_target
FROM hours AS now
JOIN hours AS past ON past.dst_addr = now.dst_addr
 AND past.hour_start BETWEEN now.hour_start - INTERVAL 23 HOURS AND now.hour_start
GROUP BY now.dst_addr, now.hour_start
