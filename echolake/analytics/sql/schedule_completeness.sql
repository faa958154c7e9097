-- uses: pings
WITH gaps AS (
    SELECT msm_id, prb_id, max(max(step)) OVER (PARTITION BY msm_id, prb_id) AS step_s,
           event_timestamp - lag(event_timestamp)
               OVER (PARTITION BY msm_id, prb_id ORDER BY event_timestamp) AS gap
    FROM pings
    WHERE msm_id IS NOT NULL AND prb_id IS NOT NULL AND step > 0 AND event_time IS NOT NULL
    GROUP BY msm_id, prb_id, event_timestamp
)
SELECT msm_id, prb_id, step_s, count(*) AS received,
       sum(if(gap <= 43200, greatest(floor(gap / step_s + 0.5) - 1, 0), 0))::BIGINT AS missed,
       count(*) FILTER (gap > 43200) AS pauses,
       max(gap) FILTER (gap <= 43200) AS longest_gap_s,
       received / (received + missed) AS completeness
FROM gaps
GROUP BY msm_id, prb_id, step_s
