WITH acknowledged AS (
    SELECT DISTINCT log_partition, log_offset
    FROM delivery_reports
    WHERE error_text IS NULL AND log_partition IS NOT NULL AND log_offset IS NOT NULL
), all_sends AS (
    SELECT log_partition, log_offset, 'confirmed' AS status
    FROM topic_messages SEMI JOIN acknowledged USING (log_partition, log_offset)
    UNION ALL
    SELECT log_partition, log_offset, 'unconfirmed'
    FROM topic_messages ANTI JOIN acknowledged USING (log_partition, log_offset)
    UNION ALL
    SELECT log_partition, log_offset, 'lost'
    FROM acknowledged ANTI JOIN topic_messages USING (log_partition, log_offset)
    UNION ALL
    SELECT log_partition, log_offset, 'failed'
    FROM delivery_reports
    WHERE error_text IS NOT NULL OR log_partition IS NULL OR log_offset IS NULL
)
SELECT log_partition, status, count(*) AS sends,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM all_sends
GROUP BY ALL
