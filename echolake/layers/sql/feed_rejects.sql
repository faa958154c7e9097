-- uses: inspected_frames
SELECT frame_id, received_at, reason, frame_text FROM inspected_frames WHERE reason IS NOT NULL
