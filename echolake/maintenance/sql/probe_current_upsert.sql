-- results: stored_and_appended_results
-- uses: timed_results
SELECT prb_id, min(event_timestamp) OVER probe AS first_seen, event_timestamp AS last_seen,
       count(*) OVER probe AS results, fw, mver, src_public_ip
FROM timed_results
WHERE prb_id IS NOT NULL AND event_time IS NOT NULL
WINDOW probe AS (PARTITION BY prb_id)
QUALIFY row_number() OVER (probe ORDER BY event_timestamp DESC, fw DESC NULLS LAST,
                                          mver DESC NULLS LAST, src_public_ip DESC NULLS LAST) = 1
