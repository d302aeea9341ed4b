WITH links(table_name, column_name) AS (VALUES
    ('routes', 'agency_id'), ('trips', 'route_id'), ('trips', 'service_id'), ('trips', 'shape_id'),
    ('stop_times', 'trip_id'), ('stop_times', 'stop_id')),
children(column_name, value, has_parent) AS (
    SELECT 'agency_id', agency_id, agency_id IN (SELECT agency_id FROM agency) FROM routes
    UNION ALL SELECT 'route_id', route_id, route_id IN (SELECT route_id FROM routes) FROM trips
    UNION ALL SELECT 'service_id', service_id, service_id IN (
        SELECT service_id FROM calendar UNION SELECT service_id FROM calendar_dates) FROM trips
    UNION ALL SELECT 'shape_id', shape_id, shape_id IN (SELECT shape_id FROM shapes) FROM trips
    UNION ALL SELECT 'trip_id', trip_id, trip_id IN (SELECT trip_id FROM trips) FROM stop_times
    UNION ALL SELECT 'stop_id', stop_id, stop_id IN (SELECT stop_id FROM stops) FROM stop_times)
SELECT table_name, column_name, count(children.column_name) AS n_rows,
       n_rows - count(*) FILTER (value <> '') AS n_blank,
       count(*) FILTER (value <> '' AND NOT has_parent) AS n_orphan_rows,
       count(DISTINCT value) FILTER (value <> '' AND NOT has_parent) AS n_orphan_keys
FROM links LEFT JOIN children USING (column_name)
GROUP BY table_name, column_name
