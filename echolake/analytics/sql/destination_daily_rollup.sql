-- uses: path_pings
SELECT CASE WHEN dst_addr IS NOT NULL THEN 'destination'
            WHEN ip_version IS NOT NULL THEN 'ip_version'
            WHEN event_date IS NOT NULL THEN 'date'
            ELSE 'all' END AS level,
       event_date, ip_version, dst_addr,
       count(*) AS total_measurements, count(DISTINCT prb_id) AS probes,
       avg(is_success) AS availability_rate, avg(latency) AS avg_latency_ms,
       avg(trunc(packet_loss)) + avg(packet_loss - trunc(packet_loss)) AS avg_packet_loss
FROM path_pings
GROUP BY ROLLUP (event_date, ip_version, dst_addr)
HAVING count(*) > 0
