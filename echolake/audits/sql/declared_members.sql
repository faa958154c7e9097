-- The members that bronze reads, each with its column.
-- uses: profile_columns
SELECT column_name,
       coalesce(MAP {'min_value': 'min', 'max_value': 'max', 'avg_value': 'avg',
                     'event_timestamp': 'timestamp', 'src_public_ip': 'from',
                     'measurement_type': 'type'}[column_name], column_name) AS member,
       data_type
FROM profile_columns
