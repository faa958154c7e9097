-- uses: timed_results, canonical_addresses
WITH named AS (
    SELECT event_date, nullif(resolved.canonical, '') AS address,
           regexp_replace(
               translate(dst_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '\.$', '') AS host_name
    FROM timed_results
    JOIN canonical_addresses AS asked ON asked.spelled = dst_name
    LEFT JOIN canonical_addresses AS resolved ON resolved.spelled = dst_addr
    WHERE NOT asked.is_address AND event_time IS NOT NULL
), counted AS (
    SELECT *, count(address) OVER (PARTITION BY event_date, host_name, address) AS times FROM named
)
SELECT event_date, host_name, count(*) AS results,
       count(*) FILTER (address IS NULL) / count(*) AS unresolved_rate,
       count(DISTINCT address) AS addresses,
       first(address ORDER BY times DESC, address) AS top_addr
FROM counted
GROUP BY ALL
