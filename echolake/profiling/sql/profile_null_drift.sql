-- uses: missing_cells
SELECT measurement_type, column_name, base_rows::BIGINT AS base_rows, new_rows::BIGINT AS new_rows,
       base_nulls / base_rows AS base_null_rate, new_nulls / new_rows AS new_null_rate,
       (50 * abs(base_nulls * new_rows - new_nulls * base_rows) > base_rows * new_rows)
           IS NOT FALSE AS drifted
FROM (
    SELECT measurement_type, column_name,
           sum(if(is_appended, 0, row_count)) AS base_rows,
           sum(if(is_appended, row_count, 0)) AS new_rows,
           sum(null_count) FILTER (NOT is_appended) AS base_nulls,
           sum(null_count) FILTER (is_appended) AS new_nulls
    FROM missing_cells
    GROUP BY ALL
)
