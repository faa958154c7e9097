-- results: decoded_messages
-- uses: bronze_decode
SELECT * FROM bronze_decode
