-- uses: pings
WITH moments AS (
    SELECT prb_id, af, event_timestamp, src_addr, fw, mver
    FROM pings
    WHERE af IN (4, 6) AND prb_id IS NOT NULL AND fw IS NOT NULL AND src_addr IS NOT NULL
      AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY prb_id, af, event_timestamp
                               ORDER BY fw DESC, mver DESC NULLS LAST, src_addr DESC) = 1
), changes AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY prb_id, af ORDER BY event_timestamp)
    QUALIFY fw IS DISTINCT FROM lag(fw) OVER w
         OR mver IS DISTINCT FROM lag(mver) OVER w
         OR src_addr IS DISTINCT FROM lag(src_addr) OVER w
)
SELECT prb_id, af, (row_number() OVER in_time)::INTEGER AS version, src_addr, fw, mver,
       event_timestamp AS valid_from, lead(event_timestamp) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY prb_id, af ORDER BY event_timestamp)
