-- uses: valid_times
SELECT coalesce(agency_id, '*') AS agency, coalesce(hour, -1) AS service_hour,
       count(DISTINCT trip_id) AS n_trips, count(DISTINCT stop_id) AS n_stops
FROM stop_times
JOIN (SELECT time AS arrival_time, seconds // 3600 AS hour FROM valid_times) USING (arrival_time)
JOIN trips USING (trip_id)
JOIN routes USING (route_id)
WHERE stop_id <> ''
GROUP BY CUBE (agency_id, hour)
HAVING count(*) > 0
