-- uses: bronze_profile_report
SELECT measurement_type, side,
       (row_number() OVER (PARTITION BY measurement_type, side
                           ORDER BY if(side = 'most', -null_count, null_count), column_name)
       )::INTEGER AS position,
       column_name, null_rate
FROM (SELECT *, unnest(['least', 'most']) AS side FROM bronze_profile_report)
QUALIFY position <= 10
