-- results: decoded_messages
-- uses: bronze_decode
SELECT DISTINCT * FROM bronze_decode
