-- results: decoded_messages
-- uses: timed_results
SELECT hour_start, uri, count(*) AS fetches,
       count(*) FILTER (status // 100 IN (1, 2, 3)) AS served,
       count(*) FILTER (status // 100 = 4) AS client_errors,
       count(*) FILTER (status // 100 = 5) AS server_errors,
       fetches - served - client_errors - server_errors AS unanswered,
       served / fetches AS served_rate
FROM (
    SELECT *,
           CASE WHEN json_type(result, '$[0].res') = 'UBIGINT'
                THEN TRY_CAST(result ->> '$[0].res' AS BIGINT) END AS status
    FROM timed_results
    WHERE measurement_type = 'http' AND uri IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY hour_start, uri
