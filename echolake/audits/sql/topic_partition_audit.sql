WITH marked AS (
    SELECT log_partition, log_offset, msg_key,
           count(msg_key) OVER (PARTITION BY log_partition, msg_key) AS key_messages,
           count(DISTINCT log_partition) OVER (PARTITION BY msg_key) AS key_partitions,
           lead(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset) AS next_offset
    FROM topic_messages
)
SELECT log_partition, count(*) AS messages,
       count(*) - count(msg_key) AS null_key_messages,
       count(DISTINCT msg_key) AS distinct_keys,
       count(DISTINCT msg_key) FILTER (key_partitions > 1) AS split_keys,
       first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key,
       max(key_messages) AS top_key_messages,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (next_offset - 1 > log_offset) AS offset_gaps
FROM marked
GROUP BY log_partition
