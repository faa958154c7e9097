-- uses: declared_members, decoded_messages, payload_members
SELECT measurement_type, member,
       CASE WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type) END AS json_type,
       count(*) AS messages,
       column_name IS NOT NULL AS declared,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM decoded_messages
JOIN payload_members USING (log_partition, log_offset)
LEFT JOIN declared_members USING (member)
GROUP BY ALL
