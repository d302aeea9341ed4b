WITH served AS (
    SELECT DISTINCT agency_id, stop_id
    FROM routes JOIN trips USING (route_id) JOIN stop_times USING (trip_id) WHERE stop_id <> '')
SELECT agency_id,
       (SELECT min(trim(agency_name, ' ')) FROM agency WHERE agency_id = ids.agency_id) AS agency_name,
       (SELECT count(DISTINCT route_id) FROM routes WHERE agency_id = ids.agency_id) AS n_routes,
       (SELECT count(DISTINCT trip_id) FROM routes JOIN trips USING (route_id)
        WHERE agency_id = ids.agency_id) AS n_trips,
       (SELECT count(*) FROM served WHERE agency_id = ids.agency_id) AS n_stops,
       (SELECT count(DISTINCT stop_id) FROM served AS own JOIN served AS other USING (stop_id)
        WHERE own.agency_id = ids.agency_id AND other.agency_id <> own.agency_id) AS n_shared_stops
FROM (SELECT agency_id FROM agency UNION SELECT agency_id FROM routes) AS ids
