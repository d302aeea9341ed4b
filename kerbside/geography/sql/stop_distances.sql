-- uses: stop_points
SELECT here.stop_id, there.stop_id AS other_stop_id,
       12742000 * asin(least(list_distance(here.point, there.point) / 2, 1)) AS distance_m
FROM stop_points AS here, stop_points AS there
WHERE distance_m <= 2000
