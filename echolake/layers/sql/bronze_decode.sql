-- results: decoded_messages
-- uses: results
SELECT * EXCLUDE (log_partition, log_offset, published_at,
                  result, cert, uri, sent_uri, ver, stratum, rt)
FROM results
