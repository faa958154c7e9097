-- uses: pings
SELECT prb_id, src_addr, fw, mver FROM pings GROUP BY ALL
