-- The JSON objects in the log and in the feed. A frame has the partition -1 and its id as offset.
-- uses: inspected_frames
SELECT *
FROM (
    SELECT log_partition, log_offset, published_at, TRY_CAST(msg_value AS JSON) AS payload
    FROM topic_messages
    UNION ALL
    SELECT -1, frame_id, received_at, TRY_CAST(frame_text AS JSON) -> 1
    FROM inspected_frames
    WHERE reason IS NULL
)
WHERE json_type(payload) = 'OBJECT'
