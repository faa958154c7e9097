-- Casting a value's JSON text fails for all but numbers, as strings keep their quotes.
-- uses: decoded_messages
WITH responses AS (
    SELECT *, measurement_type AS kind,
           CASE kind WHEN 'dns' THEN [json_extract(result, '$.rt')]
                     WHEN 'http' THEN [json_extract(result, '$[0].rt')]
                     WHEN 'sslcert' THEN [rt]
                     ELSE [json_extract(one, '$.rtt') FOR one IN json_extract(result, '$[*]')]
           END AS given,
           [TRY_CAST(one::VARCHAR AS DOUBLE) FOR one IN given] AS numbers,
           list_min([one FOR one IN numbers IF one >= 0]) AS fastest,
           json_extract(result, '$[*]')[list_position(numbers, fastest)] AS exchange,
           CASE kind WHEN 'dns' THEN json_extract(result, '$.answers')
                     WHEN 'http' THEN json_extract(result, '$[0].res')
                     WHEN 'sslcert' THEN json_extract(cert, '$[0].not_after')
                     ELSE stratum END AS counted,
           CASE WHEN json_type(counted) IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(counted::VARCHAR AS BIGINT) END AS whole,
           if(kind = 'http', sent_uri, ver) AS named,
           CASE WHEN json_type(named) = 'VARCHAR' THEN named ->> '$' END AS text
    FROM decoded_messages
    WHERE measurement_type IN ('dns', 'http', 'sslcert', 'ntp')
)
SELECT log_partition, log_offset, measurement_type, msm_id, prb_id, event_timestamp,
       fastest * if(kind = 'ntp', 1000, 1) AS response_ms,
       if(kind = 'dns', TRY_CAST(whole AS INTEGER), NULL) AS dns_answers,
       if(kind = 'http', text, NULL) AS http_uri,
       if(kind = 'http', TRY_CAST(whole AS INTEGER), NULL) AS http_status,
       if(kind = 'sslcert', text, NULL) AS tls_version,
       if(kind = 'sslcert', whole, NULL) AS cert_not_after,
       if(kind = 'ntp', TRY_CAST(whole AS INTEGER), NULL) AS ntp_stratum,
       if(kind = 'ntp', TRY_CAST(json_extract(exchange, '$.offset')::VARCHAR AS DOUBLE) * 1000, NULL)
           AS ntp_offset_ms
FROM responses
