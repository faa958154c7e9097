-- Casting a value's JSON text fails for all but numbers, as strings keep their quotes.
-- results: decoded_messages
-- uses: timed_results
WITH responses AS (
    SELECT *,
           CASE measurement_type WHEN 'dns' THEN [json_extract(result, '$.rt')]
                                 WHEN 'http' THEN [json_extract(result, '$[0].rt')]
                                 WHEN 'sslcert' THEN [rt]
                                 ELSE json_extract(result, '$[*].rtt') END AS given,
           [TRY_CAST(one::VARCHAR AS DOUBLE) FOR one IN given] AS numbers,
           list_min([one FOR one IN numbers IF one >= 0]) * if(measurement_type = 'ntp', 1000, 1)
               AS response_ms
    FROM timed_results
    WHERE measurement_type IN ('dns', 'http', 'sslcert', 'ntp')
      AND msm_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT hour_start, measurement_type, msm_id, count(*) AS total_measurements,
       count(response_ms) AS answered, count(DISTINCT prb_id) AS probes,
       count(response_ms) / count(*) AS availability_rate,
       avg(response_ms) AS avg_response_ms, max(response_ms) AS max_response_ms
FROM responses
GROUP BY ALL
