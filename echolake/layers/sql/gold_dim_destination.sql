-- uses: pings
SELECT dst_addr, proto, ip_version FROM pings WHERE dst_addr IS NOT NULL GROUP BY ALL
