-- results: decoded_frames
-- uses: bronze_decode
SELECT * FROM bronze_decode
