-- uses: clean_visits, trip_dates
SELECT clean_visits.*, route_id,
       stop_sequence = min(stop_sequence) OVER (PARTITION BY trip_id) AS is_first,
       stop_sequence = max(stop_sequence) OVER (PARTITION BY trip_id) AS is_last
FROM clean_visits
JOIN trip_dates USING (trip_id)
JOIN (SELECT trip_id, min(route_id) AS route_id FROM trips GROUP BY trip_id) USING (trip_id)
WHERE service_date = DATE '2026-08-05'
