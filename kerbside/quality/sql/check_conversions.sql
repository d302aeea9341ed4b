WITH owned_trips AS (SELECT agency_id, trip_id, service_id FROM routes JOIN trips USING (route_id)),
cells AS (
    SELECT agency_id, 'routes' AS table_name, 'route_type' AS column_name, route_type AS value
    FROM routes
    UNION ALL
    SELECT agency_id, 'trips', 'direction_id', direction_id
    FROM trips JOIN (SELECT DISTINCT agency_id, route_id FROM routes) USING (route_id)
    UNION ALL
    SELECT agency_id, 'stop_times', unnest(['stop_sequence', 'arrival_time', 'departure_time']),
           unnest([stop_sequence, arrival_time, departure_time])
    FROM stop_times JOIN (SELECT DISTINCT agency_id, trip_id FROM owned_trips) USING (trip_id)
    UNION ALL
    SELECT agency_id, 'stops', unnest(['stop_lat', 'stop_lon']), unnest([stop_lat, stop_lon])
    FROM stops
    JOIN (SELECT DISTINCT agency_id, stop_id FROM owned_trips JOIN stop_times USING (trip_id))
        USING (stop_id)
    UNION ALL
    SELECT agency_id, 'calendar', unnest(['start_date', 'end_date']), unnest([start_date, end_date])
    FROM calendar JOIN (SELECT DISTINCT agency_id, service_id FROM owned_trips) USING (service_id))
SELECT *, count(*) AS n
FROM cells
WHERE value IS NOT NULL AND NOT CASE
    WHEN table_name = 'stops' THEN regexp_full_match(value, '( *[+-]?[0-9]+(\.[0-9]+)? *)?')
    WHEN table_name = 'calendar' THEN regexp_full_match(value, '[0-9]{8}') AND value[:4] <> '0000'
                                      AND try_strptime(value, '%Y%m%d') IS NOT NULL
    WHEN column_name LIKE '%time' THEN regexp_full_match(value, '[0-9]+:[0-5][0-9]:[0-5][0-9]')
    ELSE regexp_full_match(value, ' *[+-]?[0-9]+ *') AND try_cast(value AS INTEGER) IS NOT NULL END
GROUP BY ALL
