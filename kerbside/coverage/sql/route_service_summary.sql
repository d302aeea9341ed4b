-- uses: stop_visits
SELECT route_id, day_type, route_short_name, count(*) AS n_visits,
       count(DISTINCT trip_id) AS n_trips, count(DISTINCT stop_id) AS n_stops,
       count(DISTINCT stop_id) FILTER (n_routes = 1) AS n_sole_stops,
       min(arrival_interval) AS first_arrival_s, max(arrival_interval) AS last_arrival_s
FROM stop_visits
JOIN (SELECT stop_id, day_type, count(DISTINCT route_id) AS n_routes FROM stop_visits GROUP BY ALL)
    USING (stop_id, day_type)
JOIN (SELECT route_id, min(route_short_name) AS route_short_name FROM stage_routes GROUP BY ALL)
    USING (route_id)
GROUP BY ALL
