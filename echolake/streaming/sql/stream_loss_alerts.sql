-- uses: pings
SELECT (floor(event_timestamp / 600)::BIGINT - back) * 600 AS window_start, dst_addr,
       count(*) AS pings,
       sum(sent)::BIGINT AS packets_sent,
       sum(greatest(sent - rcvd, 0))::BIGINT AS packets_lost,
       packets_lost / packets_sent AS loss_rate
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM pings)
WHERE dst_addr IS NOT NULL AND sent > 0 AND rcvd >= 0 AND event_time IS NOT NULL
GROUP BY window_start, dst_addr
HAVING count(*) >= 3 AND 5 * packets_lost >= packets_sent
