-- The last value of each top-level member, with its reading as each column type.
-- uses: payloads
SELECT log_partition, log_offset, key AS member, value, type,
       value ->> '$' AS as_text,
       TRY_CAST(as_text AS DOUBLE) AS as_double,
       CASE WHEN type = 'DOUBLE' THEN TRY_CAST(trunc(as_double) AS BIGINT)
            WHEN regexp_full_match(as_text, '[+-]?[0-9]+') THEN TRY_CAST(as_text AS BIGINT)
       END AS as_bigint,
       TRY_CAST(as_bigint AS INTEGER) AS as_int
FROM payloads, json_each(payload)
QUALIFY id = max(id) OVER (PARTITION BY log_partition, log_offset, key)
