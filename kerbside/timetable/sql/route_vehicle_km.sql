-- uses: clean_visits, trip_dates, shape_lengths
SELECT route_id, date_trunc('month', service_date)::DATE AS month_start, count(*) AS n_runs,
       count(*) FILTER (length_m IS NULL) AS n_unmeasured,
       coalesce(sum(length_m), 0) / 1000 AS vehicle_km,
       coalesce(sum(duration_s), 0) / 3600 AS vehicle_hours
FROM (SELECT trip_id, min(route_id) AS route_id, min(nullif(shape_id, '')) AS shape_id
      FROM trips GROUP BY trip_id)
JOIN trip_dates USING (trip_id)
LEFT JOIN shape_lengths USING (shape_id)
LEFT JOIN (SELECT trip_id, max(time_s) - min(time_s) AS duration_s
           FROM (SELECT trip_id, unnest([arrival_s, departure_s]) AS time_s FROM clean_visits)
           GROUP BY trip_id) USING (trip_id)
GROUP BY ALL
