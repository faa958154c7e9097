-- uses: pings
WITH families AS (
    SELECT event_date, prb_id, af,
           regexp_replace(
               translate(dst_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '\.$', '') AS host_name,
           count(*) AS total, avg(is_success) AS availability,
           list_sort(list(latency))[(count(latency) + 1) // 2] AS median
    FROM pings
    GROUP BY event_date, prb_id, af, host_name
)
SELECT event_date, prb_id, host_name, v4.total AS pings_v4, v6.total AS pings_v6,
       v4.availability AS availability_v4, v6.availability AS availability_v6,
       v4.median AS median_v4_ms, v6.median AS median_v6_ms,
       ['IPv4', 'equal', 'IPv6'][sign(v4.median - v6.median) + 2] AS faster
FROM families AS v4
JOIN families AS v6 USING (event_date, prb_id, host_name)
WHERE v4.af = 4 AND v6.af = 6
