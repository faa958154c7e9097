-- Each payload as a bronze row, with its place and its undeclared details.
-- uses: payloads, payload_members
SELECT log_partition, log_offset, published_at,
       any_value(as_int) FILTER (member = 'fw') AS fw,
       any_value(as_text) FILTER (member = 'mver') AS mver,
       any_value(as_int) FILTER (member = 'lts') AS lts,
       any_value(as_text) FILTER (member = 'dst_name') AS dst_name,
       any_value(as_int) FILTER (member = 'af') AS af,
       any_value(as_text) FILTER (member = 'dst_addr') AS dst_addr,
       any_value(as_text) FILTER (member = 'src_addr') AS src_addr,
       any_value(as_text) FILTER (member = 'proto') AS proto,
       any_value(as_int) FILTER (member = 'ttl') AS ttl,
       any_value(as_int) FILTER (member = 'size') AS size,
       any_value(as_int) FILTER (member = 'dup') AS dup,
       any_value(as_int) FILTER (member = 'rcvd') AS rcvd,
       any_value(as_int) FILTER (member = 'sent') AS sent,
       any_value(as_double) FILTER (member = 'min') AS min_value,
       any_value(as_double) FILTER (member = 'max') AS max_value,
       any_value(as_double) FILTER (member = 'avg') AS avg_value,
       any_value(as_bigint) FILTER (member = 'msm_id') AS msm_id,
       any_value(as_bigint) FILTER (member = 'prb_id') AS prb_id,
       any_value(as_bigint) FILTER (member = 'timestamp') AS event_timestamp,
       any_value(as_text) FILTER (member = 'msm_name') AS msm_name,
       any_value(as_text) FILTER (member = 'from') AS src_public_ip,
       any_value(as_text) FILTER (member = 'type') AS measurement_type,
       any_value(as_int) FILTER (member = 'step') AS step,
       any_value(value) FILTER (member = 'result') AS result,
       any_value(value) FILTER (member = 'cert') AS cert,
       any_value(as_text) FILTER (member = 'uri') AS uri,
       any_value(value) FILTER (member = 'uri') AS sent_uri,
       any_value(value) FILTER (member = 'ver') AS ver,
       any_value(value) FILTER (member = 'stratum') AS stratum,
       any_value(value) FILTER (member = 'rt') AS rt
FROM payloads
LEFT JOIN payload_members USING (log_partition, log_offset)
GROUP BY ALL
