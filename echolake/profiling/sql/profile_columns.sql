SELECT (row_number() OVER ())::INTEGER AS position, column_name,
       coalesce(MAP {'INTEGER': 'int', 'VARCHAR': 'string'}[column_type], lower(column_type))
           AS data_type
FROM (DESCRIBE bronze_measurements)
