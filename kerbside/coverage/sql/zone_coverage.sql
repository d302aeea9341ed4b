-- uses: stop_measures, clean_stops
SELECT zone_id, day_type, count(*) AS n_stops, count(total_pasadas) AS n_served,
       coalesce(sum(total_pasadas), 0)::BIGINT AS total_visits,
       coalesce(avg(buses_por_hora), 0) AS mean_frequency,
       coalesce(max(buses_por_hora), 0) AS best_frequency,
       rank() OVER (PARTITION BY day_type ORDER BY best_frequency) AS worst_rank
FROM (FROM clean_stops, unnest(['laborable', 'fin_de_semana']) AS kinds(day_type))
LEFT JOIN stop_measures USING (stop_id, day_type)
WHERE zone_id IS NOT NULL
GROUP BY zone_id, day_type
