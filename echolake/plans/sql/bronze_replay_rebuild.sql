-- uses: decoded_messages
SELECT layer, measurement_type, count(*) AS row_count, count(DISTINCT prb_id) AS probes,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM (SELECT *, unnest(['bronze', 'silver']) AS layer FROM decoded_messages)
WHERE layer = 'bronze' OR measurement_type = 'ping'
GROUP BY ALL
