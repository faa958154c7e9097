-- uses: profile_head, profile_columns
SELECT row_no, column_name, position,
       CASE WHEN data_type <> 'double' THEN cell END AS text_value,
       CASE WHEN data_type = 'double' THEN cell::DOUBLE END AS double_value
FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM profile_head WHERE row_no <= 5)
     UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
JOIN profile_columns USING (column_name)
