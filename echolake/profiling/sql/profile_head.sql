SELECT (row_number() OVER (
           ORDER BY event_timestamp, prb_id, msm_id, fw, mver, lts, dst_name, af, dst_addr,
                    src_addr, proto, ttl, size, dup, rcvd, sent, min_value, max_value, avg_value,
                    msm_name, src_public_ip, measurement_type, step
       ))::INTEGER AS row_no, *
FROM bronze_measurements
QUALIFY row_no <= 100
