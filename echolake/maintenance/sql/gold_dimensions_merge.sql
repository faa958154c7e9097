-- results: stored_and_appended_results
-- uses: pings
WITH counts AS (
    SELECT 'gold_dim_probe' AS table_name,
           count(DISTINCT (prb_id, src_addr, fw, mver)) FILTER (NOT is_appended) AS rows_before,
           count(DISTINCT (prb_id, src_addr, fw, mver)) AS rows_after
    FROM pings
    UNION ALL
    SELECT 'gold_dim_destination',
           count(DISTINCT (dst_addr, proto, ip_version)) FILTER (NOT is_appended),
           count(DISTINCT (dst_addr, proto, ip_version))
    FROM pings
    WHERE dst_addr IS NOT NULL
    UNION ALL
    SELECT 'gold_dim_datetime',
           count(DISTINCT coalesce(datetime_key, '')) FILTER (NOT is_appended),
           count(DISTINCT coalesce(datetime_key, ''))
    FROM pings
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after FROM counts
