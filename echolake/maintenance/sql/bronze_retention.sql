SELECT if(event_timestamp < 1735603200, 'archive', 'live') AS location, measurement_type,
       count(*) AS row_count,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM bronze_measurements
GROUP BY ALL
