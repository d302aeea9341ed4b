-- uses: clean_visits
SELECT route_id, min(trip_id) AS first_trip_id, stop_ids, count(DISTINCT trip_id) AS n_trips,
       1 = row_number() OVER (PARTITION BY route_id ORDER BY n_trips DESC, first_trip_id) AS is_main
FROM (SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS stop_ids FROM clean_visits GROUP BY ALL)
JOIN trips USING (trip_id)
GROUP BY route_id, stop_ids
