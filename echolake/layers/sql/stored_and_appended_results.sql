-- Bronze after the new commits.
SELECT *, false AS is_appended FROM bronze_measurements
UNION ALL BY NAME
SELECT *, true AS is_appended FROM bronze_appends
