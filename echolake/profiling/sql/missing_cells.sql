-- The rows and the missing cells per table, measurement type and column.
-- uses: stored_and_appended_results, profile_columns
SELECT is_appended, kind AS measurement_type, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR data_type = 'double' AND cell LIKE '%nan') AS null_count
FROM (
    SELECT is_appended, measurement_type AS kind,
           COLUMNS(* EXCLUDE (is_appended, committed_at))::VARCHAR
    FROM stored_and_appended_results
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_appended, kind))))
JOIN profile_columns USING (column_name)
GROUP BY ALL
