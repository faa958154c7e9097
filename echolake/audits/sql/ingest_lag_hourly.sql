-- results: decoded_messages
-- uses: timed_results
SELECT date_trunc('hour', published_at) AS published_hour, measurement_type, count(*) AS messages,
       min(lag_s) AS min_lag_s,
       list_sort(list(lag_s))[(count(*) + 1) // 2] AS median_lag_s,
       list_sort(list(lag_s))[(99 * count(*) + 99) // 100] AS p99_lag_s,
       max(lag_s) AS max_lag_s
FROM (
    SELECT *, (floor(epoch(published_at)) - epoch(event_time))::BIGINT AS lag_s FROM timed_results
)
WHERE lag_s IS NOT NULL
GROUP BY published_hour, measurement_type
