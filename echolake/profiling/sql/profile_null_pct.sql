-- uses: missing_cells, profile_columns
SELECT *, (row_number() OVER (ORDER BY null_count DESC, column_name))::INTEGER AS position
FROM (
    SELECT column_name, coalesce(sum(null_count), 0)::BIGINT AS null_count,
           100 * sum(null_count) / sum(row_count) AS null_pct
    FROM profile_columns
    LEFT JOIN (FROM missing_cells WHERE NOT is_appended) USING (column_name)
    GROUP BY column_name
)
