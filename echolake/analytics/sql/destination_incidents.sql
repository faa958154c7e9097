-- uses: path_hours
WITH bad_hours AS (
    SELECT dst_addr, hour_start, count(*) FILTER (is_down) AS down,
           hour_start - to_hours(row_number() OVER (PARTITION BY dst_addr ORDER BY hour_start))
               AS run
    FROM path_hours
    GROUP BY dst_addr, hour_start
    HAVING count(*) >= 3 AND down > count(*) / 2
)
SELECT dst_addr, min(hour_start) AS start_hour, count(DISTINCT hour_start)::INTEGER AS hours,
       max(down) AS peak_down_probes, count(DISTINCT prb_id) FILTER (is_down) AS affected_probes,
       count(DISTINCT prb_id) AS watching_probes
FROM bad_hours
JOIN path_hours USING (dst_addr, hour_start)
GROUP BY dst_addr, run
