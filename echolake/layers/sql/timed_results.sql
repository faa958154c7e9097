-- Bronze rows with their time, which is null outside the years 1 to 9999.
-- uses: results
SELECT *,
       CASE WHEN event_timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(event_timestamp * 1000000) END AS event_time,
       strftime(event_time, '%Y-%m-%d') AS event_date,
       hour(event_time)::INTEGER AS event_hour,
       date_trunc('hour', event_time) AS hour_start
FROM results
