-- The bronze rows as they are stored.
SELECT * FROM bronze_measurements
