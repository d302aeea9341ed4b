-- uses: worst_stops
SELECT day_type, n_stops, mean_frequency, buses_por_hora AS min_frequency,
       stop_id AS worst_stop_id, stop_name AS worst_stop_name
FROM (SELECT day_type, count(*) AS n_stops,
             round_even(avg(round(buses_por_hora * 100)), 0) / 100 AS mean_frequency
      FROM stop_frequency GROUP BY day_type)
LEFT JOIN (FROM worst_stops WHERE place = 1 AND buses_por_hora IS NOT NULL) USING (day_type)
