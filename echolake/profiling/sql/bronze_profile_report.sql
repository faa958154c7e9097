-- uses: missing_cells
SELECT * EXCLUDE (is_appended), null_count / row_count AS null_rate
FROM missing_cells
WHERE NOT is_appended AND measurement_type IS NOT NULL
