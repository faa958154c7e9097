-- uses: gold_dim_probe, gold_dim_destination, gold_dim_datetime, gold_fact_network_quality
WITH members AS (
    SELECT 'gold_dim_probe' AS dimension, prb_id::VARCHAR AS link FROM gold_dim_probe
    UNION ALL SELECT 'gold_dim_destination', dst_addr FROM gold_dim_destination
    UNION ALL SELECT 'gold_dim_datetime', datetime_key FROM gold_dim_datetime
), facts AS (
    SELECT 'gold_dim_probe' AS dimension, prb_id::VARCHAR AS link FROM gold_fact_network_quality
    UNION ALL SELECT 'gold_dim_destination', dst_addr FROM gold_fact_network_quality
    UNION ALL SELECT 'gold_dim_datetime', datetime_key FROM gold_fact_network_quality
), repeated AS (
    SELECT dimension, link FROM members GROUP BY ALL HAVING count(link) > 1
)
SELECT table_name,
       (SELECT count(*) FROM members WHERE dimension = table_name) AS dimension_rows,
       (SELECT count(*) FROM members
        WHERE dimension = table_name AND link IS NULL) AS null_key_rows,
       (SELECT count(*) FROM repeated WHERE dimension = table_name) AS repeated_keys,
       (SELECT count(*) FROM members ANTI JOIN facts USING (dimension, link)
        WHERE dimension = table_name) AS unused_rows,
       (SELECT count(*) FROM facts WHERE dimension = table_name) AS fact_rows,
       (SELECT count(*) FROM facts ANTI JOIN members USING (dimension, link)
        WHERE dimension = table_name) AS orphan_fact_rows,
       (SELECT count(*) FROM facts JOIN members USING (dimension, link)
        WHERE dimension = table_name) AS joined_rows
FROM (SELECT unnest(['gold_dim_probe', 'gold_dim_destination', 'gold_dim_datetime']) AS table_name)
