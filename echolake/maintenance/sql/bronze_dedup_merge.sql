-- uses: stored_and_appended_results
SELECT DISTINCT * EXCLUDE (is_appended, committed_at)
FROM stored_and_appended_results
QUALIFY msm_id IS NULL OR prb_id IS NULL OR event_timestamp IS NULL OR row_number() OVER (
    PARTITION BY msm_id, prb_id, event_timestamp
    ORDER BY committed_at DESC NULLS LAST, fw, mver, lts, dst_name, af, dst_addr, src_addr, proto,
             ttl, size, dup, rcvd, sent, min_value, max_value, avg_value, msm_name, src_public_ip,
             measurement_type, step
) = 1
