-- uses: legs, stop_points
SELECT from_stop_id, to_stop_id, n_legs, coalesce(len(runs), 0) AS n_timed, runs[1] AS min_run_s,
       runs[(len(runs) + 1) // 2] AS median_run_s, runs[-1] AS max_run_s,
       12742000 * asin(list_distance(here.point, there.point) / 2) AS distance_m
FROM (SELECT from_stop_id, to_stop_id, count(*) AS n_legs,
             list(run_s ORDER BY run_s) FILTER (run_s >= 0) AS runs
      FROM legs GROUP BY ALL)
LEFT JOIN stop_points AS here ON here.stop_id = from_stop_id
LEFT JOIN stop_points AS there ON there.stop_id = to_stop_id
