-- uses: stage_routes
SELECT trip_id, route_id, service_id, trim(trip_headsign, ' ') AS trip_headsign,
       try_cast(direction_id AS INTEGER) AS direction_id, shape_id
FROM trips JOIN stage_routes USING (route_id)
