-- Each frame with the reason why it is unusable, if any.
SELECT *,
       CASE WHEN coalesce(trim(frame_text, E' \t\r\n'), '') = '' THEN 'empty'
            WHEN NOT json_valid(frame_text) THEN 'not_json'
            WHEN json_type(frame_text) <> 'ARRAY' THEN 'not_array'
            WHEN json_array_length(frame_text) <> 2 THEN 'wrong_length'
            WHEN json_type(frame_text, '$[1]') <> 'OBJECT' THEN 'payload_not_object'
       END AS reason
FROM feed_frames
