-- results: stored_and_appended_results
-- uses: gold_fact_network_quality, path_pings
SELECT *
FROM gold_fact_network_quality
JOIN (
    SELECT datetime_key, prb_id, dst_addr,
           CASE WHEN bool_and(is_appended) THEN 'inserted'
                WHEN bool_or(is_appended) THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM path_pings
    GROUP BY ALL
) USING (datetime_key, prb_id, dst_addr)
