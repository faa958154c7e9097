-- uses: pings
SELECT msm_id, prb_id, dst_addr, event_timestamp,
       concat_ws(',',
           CASE WHEN prb_id IS NULL THEN 'no_probe' END,
           CASE WHEN coalesce(dst_addr, '') = '' THEN 'no_destination' END,
           CASE WHEN event_time IS NULL THEN 'bad_time' END,
           CASE WHEN ip_version = 'UNKNOWN' THEN 'bad_family' END,
           CASE WHEN sent IS NULL OR sent <= 0 THEN 'nothing_sent' END,
           CASE WHEN rcvd IS NULL OR rcvd < 0 OR rcvd > sent THEN 'bad_received' END,
           CASE WHEN rcvd > 0 AND usable < 3 THEN 'missing_latency' END,
           CASE WHEN rcvd = 0 AND usable > 0 THEN 'phantom_latency' END,
           CASE WHEN usable = 3 AND (min_value > avg_value OR avg_value > max_value)
                THEN 'latency_order' END
       ) AS reasons
FROM (SELECT *, list_count([min_latency_ms, avg_latency_ms, max_latency_ms]) AS usable FROM pings)
WHERE reasons <> ''
