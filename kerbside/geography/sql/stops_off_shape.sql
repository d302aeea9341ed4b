-- uses: shape_pieces, clean_visits, clean_stops
WITH calls AS (
    SELECT shape_id, stop_id, count(DISTINCT trip_id) AS n_trips
    FROM trips JOIN clean_visits USING (trip_id) GROUP BY ALL),
flat AS (
    SELECT shape_id, stop_id, n_trips,
           6371000 * radians(lon - stop_lon) * cos(radians(stop_lat)) AS x,
           6371000 * radians(lat - stop_lat) AS y,
           6371000 * radians(next_lon - lon) * cos(radians(stop_lat)) AS dx,
           6371000 * radians(next_lat - lat) AS dy,
           if(dx = 0 AND dy = 0, 0, least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy)))) AS t
    FROM calls JOIN clean_stops USING (stop_id) JOIN shape_pieces USING (shape_id))
SELECT shape_id, stop_id, min(sqrt((x + t * dx) ** 2 + (y + t * dy) ** 2)) AS offset_m, n_trips
FROM flat
GROUP BY shape_id, stop_id, n_trips
HAVING offset_m > 100
