-- uses: decoded_payloads
SELECT * FROM decoded_payloads WHERE log_partition = -1
