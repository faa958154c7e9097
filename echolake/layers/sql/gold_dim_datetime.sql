-- uses: pings
SELECT datetime_key, event_date, event_hour,
       year(hour_start)::INTEGER AS event_year,
       month(hour_start)::INTEGER AS event_month,
       day(hour_start)::INTEGER AS event_day,
       coalesce(['night', 'morning', 'afternoon'][event_hour // 6 + 1], 'evening') AS day_period
FROM pings
GROUP BY ALL
