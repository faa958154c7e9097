-- results: decoded_frames
-- uses: gold_fact_network_quality
SELECT * FROM gold_fact_network_quality
