-- uses: gold_fact_network_quality, gold_dim_datetime, gold_dim_destination
SELECT day_period, ip_version, count(*) AS fact_rows, count(DISTINCT prb_id) AS probes,
       sum(total_measurements)::BIGINT AS total_measurements,
       sum(successful_measurements) / sum(total_measurements) AS availability_rate,
       sum(failed_measurements) / sum(total_measurements) AS failure_rate,
       weighted_avg(avg_latency_ms, total_measurements) AS avg_latency_ms
FROM gold_fact_network_quality
JOIN gold_dim_datetime USING (datetime_key)
JOIN (SELECT dst_addr, min(ip_version) AS ip_version FROM gold_dim_destination GROUP BY dst_addr)
     USING (dst_addr)
GROUP BY day_period, ip_version
