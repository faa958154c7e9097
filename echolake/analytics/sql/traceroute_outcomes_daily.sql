-- uses: silver_traceroute_hops, canonical_addresses
WITH hops AS (
    SELECT sent.* REPLACE (target.canonical AS dst_addr, router.canonical AS hop_addr)
    FROM silver_traceroute_hops AS sent
    LEFT JOIN canonical_addresses AS target ON target.spelled = dst_addr
    LEFT JOIN canonical_addresses AS router ON router.spelled = hop_addr
), visits AS (
    SELECT * FROM hops
    WHERE hop_addr IS NOT NULL
    QUALIFY hop_addr IS DISTINCT FROM
            lag(hop_addr) OVER (PARTITION BY log_partition, log_offset ORDER BY position)
), routes AS (
    SELECT log_partition, log_offset, min(hop) FILTER (hop_addr = dst_addr) AS arrival,
           count(*) > count(DISTINCT hop_addr) AS has_loop, arg_max(hop_addr, position) AS last_addr
    FROM visits
    GROUP BY ALL
), traces AS (
    SELECT DISTINCT log_partition, log_offset, dst_addr, arrival, has_loop,
           strftime(make_timestamp(event_timestamp * 1000000), '%Y-%m-%d') AS event_date,
           if(arrival IS NULL, last_addr, NULL) AS dead_end
    FROM hops
    LEFT JOIN routes USING (log_partition, log_offset)
    WHERE dst_addr IS NOT NULL AND event_timestamp BETWEEN -62135596800 AND 253402300799
), counted AS (
    SELECT *, count(dead_end) OVER (PARTITION BY event_date, dst_addr, dead_end) AS times
    FROM traces
)
SELECT event_date, dst_addr, count(*) AS traces, count(arrival) AS arrived,
       count(*) FILTER (has_loop) AS looped, min(arrival) AS least_hops,
       first(dead_end ORDER BY times DESC, dead_end) AS dead_end_addr, max(times) AS dead_end_traces
FROM counted
GROUP BY ALL
