-- uses: silver_ping
SELECT * FROM silver_ping
