-- uses: path_hours
WITH counted AS (
    SELECT hour_start, prb_id, dst_addr,
           count(*) OVER probe - 1 AS other_destinations,
           count(*) FILTER (is_down) OVER probe - 1 AS other_destinations_down,
           count(*) OVER destination - 1 AS other_probes,
           count(*) FILTER (is_down) OVER destination - 1 AS other_probes_down
    FROM path_hours
    WINDOW probe AS (PARTITION BY hour_start, prb_id),
           destination AS (PARTITION BY hour_start, dst_addr)
    QUALIFY is_down
)
SELECT *,
       CASE WHEN other_destinations_down > other_destinations / 2
                 THEN if(other_probes_down > other_probes / 2, 'both', 'probe')
            WHEN other_probes_down > other_probes / 2 THEN 'destination'
            WHEN other_destinations = 0 OR other_probes = 0 THEN 'unknown'
            ELSE 'path' END AS blame
FROM counted
