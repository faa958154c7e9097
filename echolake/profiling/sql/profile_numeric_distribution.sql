SELECT measurement_type, column_name, count(*) AS value_count,
       count(*) FILTER (cell < 0) AS negative_count,
       min(cell) AS lowest,
       list_sort(list(cell))[(count(*) + 3) // 4] AS lower_quartile,
       list_sort(list(cell))[(count(*) + 1) // 2] AS median,
       list_sort(list(cell))[(3 * count(*) + 3) // 4] AS upper_quartile,
       max(cell) AS highest,
       avg(cell) AS mean
FROM bronze_measurements
     UNPIVOT (cell FOR column_name IN (lts, ttl, size, dup, rcvd, sent,
                                       min_value, max_value, avg_value, step))
WHERE isfinite(cell)
GROUP BY measurement_type, column_name
