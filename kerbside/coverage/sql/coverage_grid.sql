-- uses: stop_measures, clean_stops
SELECT cells_per_degree, floor(stop_lat * cells_per_degree)::INTEGER AS cell_y,
       floor(stop_lon * cells_per_degree)::INTEGER AS cell_x, day_type,
       count(*) AS n_stops, sum(total_pasadas)::BIGINT AS total_visits,
       avg(buses_por_hora) AS mean_frequency, max(buses_por_hora) AS best_frequency
FROM stop_measures JOIN clean_stops USING (stop_id), unnest([4, 16, 64]) AS zooms(cells_per_degree)
GROUP BY ALL
