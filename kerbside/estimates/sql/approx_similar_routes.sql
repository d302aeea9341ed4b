WITH calls AS (
    SELECT route_id, stop_id, count(*) OVER (PARTITION BY route_id) AS n_stops
    FROM (SELECT DISTINCT route_id, stop_id
          FROM routes JOIN trips USING (route_id) JOIN stop_times USING (trip_id) WHERE stop_id <> ''))
SELECT own.route_id, other.route_id AS other_route_id, count(*) AS n_shared,
       n_shared / (own.n_stops + other.n_stops - n_shared) AS similarity
FROM calls AS own JOIN calls AS other USING (stop_id)
WHERE own.route_id < other.route_id
GROUP BY own.route_id, other.route_id, own.n_stops, other.n_stops
HAVING similarity >= 0.6
