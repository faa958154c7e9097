-- uses: path_pings
SELECT event_date,
       (row_number() OVER (PARTITION BY event_date
                           ORDER BY sum(is_success) / count(*), count(*) DESC, dst_addr)
       )::INTEGER AS position,
       dst_addr, count(*) AS total_measurements, count(DISTINCT prb_id) AS probes,
       avg(is_success) AS availability_rate
FROM path_pings
GROUP BY event_date, dst_addr
HAVING count(*) >= 20
QUALIFY position <= 10
