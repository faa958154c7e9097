-- uses: declared_members, payloads, payload_members
SELECT member,
       (SELECT count(*) FROM payloads WHERE log_partition >= 0) - count(type) AS absent,
       count(*) FILTER (type = 'NULL') AS json_null,
       CASE data_type WHEN 'int' THEN count(as_int) WHEN 'bigint' THEN count(as_bigint)
                      WHEN 'double' THEN count(as_double) ELSE count(as_text) END AS decoded,
       count(type) - json_null - decoded AS unusable
FROM declared_members
LEFT JOIN (FROM payload_members WHERE log_partition >= 0) USING (member)
GROUP BY member, data_type
