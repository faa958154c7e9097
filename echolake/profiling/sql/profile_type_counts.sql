SELECT measurement_type, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, measurement_type NULLS LAST))::INTEGER
           AS position
FROM bronze_measurements
GROUP BY measurement_type
