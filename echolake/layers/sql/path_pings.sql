-- The pings that have a probe, a destination and a time.
-- uses: pings
SELECT * FROM pings WHERE prb_id IS NOT NULL AND dst_addr IS NOT NULL AND event_time IS NOT NULL
