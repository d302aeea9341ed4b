-- uses: weekday_visits
SELECT stop_id, count(*) AS n_departures, avg(gap) AS mean_gap_s,
       list(gap ORDER BY gap)[(count(gap) + 1) // 2] AS median_gap_s, max(gap) AS max_gap_s,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s
FROM (SELECT stop_id,
             departure_s - lag(departure_s) OVER (PARTITION BY stop_id ORDER BY departure_s) AS gap
      FROM weekday_visits WHERE departure_s IS NOT NULL AND NOT is_last)
GROUP BY stop_id
