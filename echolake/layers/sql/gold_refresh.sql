-- uses: gold_dim_probe, gold_dim_destination, gold_dim_datetime, gold_fact_network_quality
SELECT 'gold_dim_probe' AS table_name, count(*) AS row_count FROM gold_dim_probe
UNION ALL SELECT 'gold_dim_destination', count(*) FROM gold_dim_destination
UNION ALL SELECT 'gold_dim_datetime', count(*) FROM gold_dim_datetime
UNION ALL SELECT 'gold_fact_network_quality', count(*) FROM gold_fact_network_quality
