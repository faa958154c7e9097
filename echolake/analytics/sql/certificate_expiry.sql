-- uses: decoded_messages
SELECT dst_addr, cert ->> '$[0].subject' AS subject,
       TRY_CAST(cert ->> '$[0].not_after' AS BIGINT) AS not_after,
       count(DISTINCT prb_id) AS probes, max(published_at) AS last_seen,
       floor((not_after - floor(epoch(last_seen))) / 86400)::BIGINT AS days_left,
       CASE WHEN days_left < 0 THEN 'expired'
            WHEN days_left < 30 THEN 'renew'
            ELSE 'valid' END AS state
FROM decoded_messages
WHERE measurement_type = 'sslcert' AND dst_addr IS NOT NULL
  AND json_type(cert, '$[0].not_after') IN ('BIGINT', 'UBIGINT')
  AND not_after BETWEEN -62135596800 AND 253402300799
GROUP BY dst_addr, subject, not_after
