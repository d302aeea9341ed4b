-- uses: calendar_day_types
WITH routed AS (SELECT trip_id, service_id, agency_id FROM trips JOIN routes USING (route_id)),
own AS (FROM routed WHERE agency_id = 'AG0'),
fates AS (
    SELECT trip_id, CASE
        WHEN trip_id NOT IN (SELECT trip_id FROM trips) THEN 'unknown_trip'
        WHEN trip_id NOT IN (SELECT trip_id FROM routed) THEN 'unknown_route'
        WHEN trip_id NOT IN (SELECT trip_id FROM own) THEN 'other_agency'
        WHEN trip_id NOT IN (SELECT trip_id FROM own JOIN calendar USING (service_id))
            THEN 'no_calendar'
        WHEN trip_id NOT IN (SELECT trip_id FROM own JOIN calendar_day_types USING (service_id))
            THEN 'no_day'
        WHEN stop_id NOT IN (SELECT stop_id FROM stops) THEN 'unknown_stop'
        WHEN stop_id NOT IN (SELECT stop_id FROM stops WHERE stop_lat <> '' AND stop_lon <> '')
            THEN 'no_coordinates'
        ELSE 'counted' END AS reason
    FROM stop_times)
SELECT reason, count(trip_id) AS n_rows, count(DISTINCT trip_id) AS n_trips
FROM unnest(['unknown_trip', 'unknown_route', 'other_agency', 'no_calendar', 'no_day',
             'unknown_stop', 'no_coordinates', 'counted']) AS reasons(reason)
LEFT JOIN fates USING (reason)
GROUP BY reason
